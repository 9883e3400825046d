-- quarterly_trend: DuckDB statement of the job's result over the stored tables.
WITH days AS (
  SELECT d.*, f.rev, f.n FROM dim_date d LEFT JOIN (SELECT date_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY date_key) f ON f.date_key = d.date_key
  WHERE d.date_key <> 0 AND d.full_date IS NOT NULL
)
SELECT year_num, quarter_num, CAST(coalesce(sum(rev), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS orders_count
FROM days GROUP BY year_num, quarter_num
