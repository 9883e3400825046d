-- store_supplier_mix: DuckDB statement of the job's result over the stored tables.
WITH pairs AS (
  SELECT f.store_key, f.supplier_key, s.name AS store_name, u.name AS supplier_name,
    CAST(coalesce(sum(f.sale_total_price), 0) AS DECIMAL(18,2)) AS total_revenue,
    CAST(count(*) AS BIGINT) AS orders_count
  FROM fact_sales f
  JOIN dim_store s ON s.store_key = f.store_key
  JOIN dim_supplier u ON u.supplier_key = f.supplier_key
  GROUP BY ALL
), stores AS (
  SELECT store_key, sum(total_revenue) AS revenue FROM pairs GROUP BY store_key
)
SELECT p.*, CASE WHEN s.revenue = 0 THEN 0.0 ELSE CAST(p.total_revenue AS DOUBLE) / CAST(s.revenue AS DOUBLE) END AS revenue_share
FROM pairs p JOIN stores s ON s.store_key = p.store_key
