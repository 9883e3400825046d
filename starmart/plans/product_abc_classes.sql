-- product_abc_classes: DuckDB statement of the job's result over the stored tables.
WITH products AS (
  SELECT p.product_key, CAST(coalesce(sum(f.sale_total_price), 0) AS DECIMAL(18,2)) AS total_revenue
  FROM dim_product p JOIN fact_sales f ON f.product_key = p.product_key
  WHERE p.product_key <> 0 GROUP BY p.product_key HAVING sum(f.sale_total_price) > 0
), summed AS (
  SELECT *, CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_key ROWS UNBOUNDED PRECEDING) * 100 AS HUGEINT) AS upto,
    CAST(total_revenue * 100 AS HUGEINT) AS own, CAST(sum(total_revenue) OVER () * 100 AS HUGEINT) AS total
  FROM products
)
SELECT product_key, total_revenue, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
  CASE WHEN 100 * (upto - own) < 80 * total THEN 'A' WHEN 100 * (upto - own) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM summed
