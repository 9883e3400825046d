-- mart_sales_by_stores: DuckDB statement of the job's result over the stored tables.
WITH stores_mart AS (
  SELECT store_key, store_name, store_city, store_country, total_revenue, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_check,
    CAST(row_number() OVER (ORDER BY total_revenue DESC, store_key) AS BIGINT) AS revenue_rank
  FROM (
    SELECT d.store_key, d.name AS store_name, d.city AS store_city, d.country AS store_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count
    FROM dim_store d LEFT JOIN (SELECT store_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY store_key) f ON f.store_key = d.store_key
  ) m
)
SELECT * FROM stores_mart
