-- mart_sales_by_time: DuckDB statement of the job's result over the stored tables.
WITH time_mart AS (
  SELECT year_num, month_num, month_name, total_revenue, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_amount,
    period_start, period_end
  FROM (
    SELECT d.year_num, d.month_num, min(d.month_name) AS month_name,
      CAST(coalesce(sum(f.rev), 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS orders_count,
      min(d.full_date) AS period_start, max(d.full_date) AS period_end
    FROM dim_date d LEFT JOIN (SELECT date_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY date_key) f ON f.date_key = d.date_key
    WHERE d.date_key <> 0 AND d.full_date IS NOT NULL
    GROUP BY d.year_num, d.month_num
  ) m
)
SELECT * FROM time_mart
