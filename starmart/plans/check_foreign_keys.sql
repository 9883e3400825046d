-- check_foreign_keys: DuckDB statement of the job's result over the stored tables.
SELECT f.sale_key, 'customer_key' AS key_column, CAST(f.customer_key AS BIGINT) AS key_value FROM fact_sales f WHERE f.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)
UNION ALL
SELECT f.sale_key, 'seller_key' AS key_column, CAST(f.seller_key AS BIGINT) AS key_value FROM fact_sales f WHERE f.seller_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_key = f.seller_key)
UNION ALL
SELECT f.sale_key, 'product_key' AS key_column, CAST(f.product_key AS BIGINT) AS key_value FROM fact_sales f WHERE f.product_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL
SELECT f.sale_key, 'store_key' AS key_column, CAST(f.store_key AS BIGINT) AS key_value FROM fact_sales f WHERE f.store_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_key = f.store_key)
UNION ALL
SELECT f.sale_key, 'supplier_key' AS key_column, CAST(f.supplier_key AS BIGINT) AS key_value FROM fact_sales f WHERE f.supplier_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_key = f.supplier_key)
UNION ALL
SELECT f.sale_key, 'date_key' AS key_column, CAST(f.date_key AS BIGINT) AS key_value FROM fact_sales f WHERE f.date_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
