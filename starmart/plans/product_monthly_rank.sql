-- product_monthly_rank: DuckDB statement of the job's result over the stored tables.
WITH sold AS (
  SELECT p.product_key, CAST(date_trunc('month', d.full_date) AS DATE) AS month, any_value(p.name) AS product_name,
    any_value(p.category) AS category, CAST(coalesce(sum(f.sale_quantity), 0) AS BIGINT) AS total_quantity
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key JOIN dim_date d ON d.date_key = f.date_key
  WHERE d.date_key <> 0 AND d.full_date IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, month ORDER BY total_quantity DESC, product_key) AS quantity_rank FROM sold
)
SELECT r.*, q.quantity_rank AS previous_rank, q.quantity_rank - r.quantity_rank AS rank_change
FROM ranked r LEFT JOIN ranked q ON q.product_key = r.product_key AND q.month + INTERVAL 1 MONTH = r.month
