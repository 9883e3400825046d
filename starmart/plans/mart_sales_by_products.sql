-- mart_sales_by_products: DuckDB statement of the job's result over the stored tables.
WITH products_mart AS (
  SELECT product_key, product_name, product_category, total_revenue, total_sales_qty,
    CAST(row_number() OVER (ORDER BY total_sales_qty DESC, product_key) AS BIGINT) AS sales_rank, avg_rating, reviews_count
  FROM (
    SELECT d.product_key, d.name AS product_name, d.category AS product_category,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.qty, 0) AS BIGINT) AS total_sales_qty,
      CAST(coalesce(d.rating, 0) AS DECIMAL(5,2)) AS avg_rating, CAST(coalesce(d.reviews, 0) AS BIGINT) AS reviews_count
    FROM dim_product d LEFT JOIN (SELECT product_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY product_key) f ON f.product_key = d.product_key
  ) m
)
SELECT * FROM products_mart
