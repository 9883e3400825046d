-- category_monthly_revenue: DuckDB statement of the job's result over the stored tables.
SELECT p.category, d.year_num, d.month_num,
  CAST(coalesce(sum(f.sale_total_price), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(sum(f.sale_quantity), 0) AS BIGINT) AS total_quantity,
  CAST(count(*) AS BIGINT) AS orders_count
FROM fact_sales f
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_date d ON d.date_key = f.date_key AND d.date_key <> 0 AND d.full_date IS NOT NULL
GROUP BY p.category, d.year_num, d.month_num
