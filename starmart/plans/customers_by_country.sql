-- customers_by_country: DuckDB statement of the job's result over the stored tables.
WITH customers_mart AS (
  SELECT customer_key, customer_full_name, customer_country, total_purchase_amount, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(NULL AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_purchase_amount) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_purchase_amount) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_check,
    CAST(row_number() OVER (ORDER BY total_purchase_amount DESC, customer_key) AS BIGINT) AS spend_rank
  FROM (
    SELECT d.customer_key, d.first_name || ' ' || d.last_name AS customer_full_name, d.country AS customer_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_purchase_amount, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count
    FROM dim_customer d LEFT JOIN (SELECT customer_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY customer_key) f ON f.customer_key = d.customer_key
  ) m
)
SELECT coalesce(customer_country, 'UNKNOWN') AS customer_country, CAST(count(*) FILTER (WHERE customer_key <> 0) AS BIGINT) AS customers
FROM customers_mart GROUP BY 1
