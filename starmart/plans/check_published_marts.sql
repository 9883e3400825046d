-- check_published_marts: DuckDB statement of the job's result over the stored tables.
SELECT s.sink, e.mart, e.n AS row_count, e.n > 0 AS ok FROM (SELECT 'mart_sales_by_products' AS mart, CAST(count(*) AS BIGINT) AS n FROM dim_product
UNION ALL SELECT 'mart_sales_by_customers', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'mart_sales_by_time', CAST(count(DISTINCT (year_num, month_num)) AS BIGINT) FROM dim_date WHERE date_key <> 0 AND full_date IS NOT NULL
UNION ALL SELECT 'mart_sales_by_stores', CAST(count(*) AS BIGINT) FROM dim_store
UNION ALL SELECT 'mart_sales_by_suppliers', CAST(count(*) AS BIGINT) FROM dim_supplier
UNION ALL SELECT 'mart_product_quality', CAST(count(*) AS BIGINT) FROM dim_product) e, (VALUES ('sorted'), ('keyed')) s(sink)
