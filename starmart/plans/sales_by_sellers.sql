-- sales_by_sellers: DuckDB statement of the job's result over the stored tables.
WITH sellers_mart AS (
  SELECT seller_key, seller_full_name, seller_country, total_revenue, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_check,
    CAST(row_number() OVER (ORDER BY total_revenue DESC, seller_key) AS BIGINT) AS revenue_rank
  FROM (
    SELECT d.seller_key, d.first_name || ' ' || d.last_name AS seller_full_name, d.country AS seller_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count
    FROM dim_seller d LEFT JOIN (SELECT seller_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY seller_key) f ON f.seller_key = d.seller_key
  ) m
)
SELECT * FROM sellers_mart
