-- mart_sales_by_suppliers: DuckDB statement of the job's result over the stored tables.
WITH suppliers_mart AS (
  SELECT supplier_key, supplier_name, supplier_country, total_revenue,
    CASE WHEN coalesce(priced_lines, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((price_sum) * 100 AS HUGEINT)) * ((2 * abs(CAST((price_sum) * 100 AS HUGEINT)) + (priced_lines)) // (2 * (priced_lines))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_product_price,
    orders_count,
    CAST(row_number() OVER (ORDER BY total_revenue DESC, supplier_key) AS BIGINT) AS revenue_rank
  FROM (
    SELECT d.supplier_key, d.name AS supplier_name, d.country AS supplier_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count,
      f.price_sum, f.priced_lines
    FROM dim_supplier d LEFT JOIN (
      SELECT fs.supplier_key, sum(fs.sale_total_price) AS rev, count(*) AS n,
        sum(p.price) AS price_sum, count(p.price) AS priced_lines
      FROM fact_sales fs LEFT JOIN dim_product p ON p.product_key = fs.product_key
      GROUP BY fs.supplier_key
    ) f ON f.supplier_key = d.supplier_key
  ) m
)
SELECT * FROM suppliers_mart
