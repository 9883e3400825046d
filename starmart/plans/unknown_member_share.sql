-- unknown_member_share: DuckDB statement of the job's result over the stored tables.
SELECT 'customer_key' AS key_column, CAST(count(*) FILTER (WHERE customer_key = 0) AS BIGINT) AS unknown_rows,
  CAST(coalesce(sum(sale_total_price) FILTER (WHERE customer_key = 0), 0) AS DECIMAL(18,2)) AS unknown_revenue,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE customer_key = 0) AS DOUBLE) / count(*) END AS share
FROM fact_sales
UNION ALL
SELECT 'seller_key' AS key_column, CAST(count(*) FILTER (WHERE seller_key = 0) AS BIGINT) AS unknown_rows,
  CAST(coalesce(sum(sale_total_price) FILTER (WHERE seller_key = 0), 0) AS DECIMAL(18,2)) AS unknown_revenue,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE seller_key = 0) AS DOUBLE) / count(*) END AS share
FROM fact_sales
UNION ALL
SELECT 'product_key' AS key_column, CAST(count(*) FILTER (WHERE product_key = 0) AS BIGINT) AS unknown_rows,
  CAST(coalesce(sum(sale_total_price) FILTER (WHERE product_key = 0), 0) AS DECIMAL(18,2)) AS unknown_revenue,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE product_key = 0) AS DOUBLE) / count(*) END AS share
FROM fact_sales
UNION ALL
SELECT 'store_key' AS key_column, CAST(count(*) FILTER (WHERE store_key = 0) AS BIGINT) AS unknown_rows,
  CAST(coalesce(sum(sale_total_price) FILTER (WHERE store_key = 0), 0) AS DECIMAL(18,2)) AS unknown_revenue,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE store_key = 0) AS DOUBLE) / count(*) END AS share
FROM fact_sales
UNION ALL
SELECT 'supplier_key' AS key_column, CAST(count(*) FILTER (WHERE supplier_key = 0) AS BIGINT) AS unknown_rows,
  CAST(coalesce(sum(sale_total_price) FILTER (WHERE supplier_key = 0), 0) AS DECIMAL(18,2)) AS unknown_revenue,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE supplier_key = 0) AS DOUBLE) / count(*) END AS share
FROM fact_sales
UNION ALL
SELECT 'date_key' AS key_column, CAST(count(*) FILTER (WHERE date_key = 0) AS BIGINT) AS unknown_rows,
  CAST(coalesce(sum(sale_total_price) FILTER (WHERE date_key = 0), 0) AS DECIMAL(18,2)) AS unknown_revenue,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE date_key = 0) AS DOUBLE) / count(*) END AS share
FROM fact_sales
