-- check_row_counts: DuckDB statement of the job's result over the stored tables.
SELECT 'sales_feed' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_feed
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_seller', CAST(count(*) AS BIGINT) FROM dim_seller
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_store', CAST(count(*) AS BIGINT) FROM dim_store
UNION ALL SELECT 'dim_supplier', CAST(count(*) AS BIGINT) FROM dim_supplier
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales
