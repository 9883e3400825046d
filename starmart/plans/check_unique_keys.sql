-- check_unique_keys: DuckDB statement of the job's result over the stored tables.
SELECT 'dim_customer' AS table_name, 'customer_key' AS key_columns, coalesce(CAST(customer_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_customer GROUP BY customer_key HAVING count(*) > 1 OR customer_key IS NULL
UNION ALL
SELECT 'dim_seller' AS table_name, 'seller_key' AS key_columns, coalesce(CAST(seller_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_seller GROUP BY seller_key HAVING count(*) > 1 OR seller_key IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS key_columns, coalesce(CAST(product_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_product GROUP BY product_key HAVING count(*) > 1 OR product_key IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'store_key' AS key_columns, coalesce(CAST(store_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_store GROUP BY store_key HAVING count(*) > 1 OR store_key IS NULL
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_key' AS key_columns, coalesce(CAST(supplier_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_supplier GROUP BY supplier_key HAVING count(*) > 1 OR supplier_key IS NULL
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS key_columns, coalesce(CAST(date_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_date GROUP BY date_key HAVING count(*) > 1 OR date_key IS NULL
UNION ALL
SELECT 'fact_sales' AS table_name, 'sale_key' AS key_columns, coalesce(CAST(sale_key AS VARCHAR), 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM fact_sales GROUP BY sale_key HAVING count(*) > 1 OR sale_key IS NULL
UNION ALL
SELECT 'dim_customer', 'source_customer_id', CAST(source_customer_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_customer WHERE source_customer_id IS NOT NULL GROUP BY source_customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_seller', 'source_seller_id', CAST(source_seller_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_seller WHERE source_seller_id IS NOT NULL GROUP BY source_seller_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', 'source_product_id', CAST(source_product_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_product WHERE source_product_id IS NOT NULL GROUP BY source_product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_store', 'name,phone', CAST(name AS VARCHAR) || '|' || CAST(phone AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_store WHERE name IS NOT NULL AND phone IS NOT NULL GROUP BY name, phone HAVING count(*) > 1
UNION ALL
SELECT 'dim_supplier', 'name,email', CAST(name AS VARCHAR) || '|' || CAST(email AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_supplier WHERE name IS NOT NULL AND email IS NOT NULL GROUP BY name, email HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'full_date', CAST(full_date AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1
