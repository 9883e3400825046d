-- feed_quality_profile: DuckDB statement of the job's result over the stored tables.
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_first_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_first_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_first_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_last_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_last_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_last_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_age' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE customer_age IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT customer_age) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_email' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_email, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_email, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_country' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_country, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_country, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_postal_code' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_postal_code, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_postal_code, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_pet_type' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_pet_type, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_pet_type, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_pet_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_pet_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_pet_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'customer_pet_breed' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(customer_pet_breed, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(customer_pet_breed, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'seller_first_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(seller_first_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(seller_first_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'seller_last_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(seller_last_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(seller_last_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'seller_email' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(seller_email, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(seller_email, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'seller_country' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(seller_country, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(seller_country, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'seller_postal_code' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(seller_postal_code, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(seller_postal_code, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_category' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_category, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_category, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_price' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT product_price) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_quantity' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE product_quantity IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT product_quantity) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'sale_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(sale_date, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(sale_date, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'sale_customer_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE sale_customer_id IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'sale_seller_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE sale_seller_id IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT sale_seller_id) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'sale_product_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE sale_product_id IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT sale_product_id) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'sale_quantity' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE sale_quantity IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT sale_quantity) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'sale_total_price' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE sale_total_price IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT sale_total_price) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_location' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_location, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_location, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_city' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_city, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_city, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_state' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_state, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_state, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_country' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_country, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_country, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_phone' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_phone, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_phone, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'store_email' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(store_email, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(store_email, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'pet_category' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(pet_category, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(pet_category, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_weight' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE product_weight IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT product_weight) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_color' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_color, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_color, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_size' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_size, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_size, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_brand' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_brand, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_brand, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_material' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_material, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_material, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_description' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_description, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_description, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_rating' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE product_rating IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT product_rating) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_reviews' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE product_reviews IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT product_reviews) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_release_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_release_date, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_release_date, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'product_expiry_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(product_expiry_date, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(product_expiry_date, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_name, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_name, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_contact' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_contact, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_contact, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_email' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_email, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_email, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_phone' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_phone, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_phone, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_address' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_address, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_address, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_city' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_city, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_city, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
UNION ALL
SELECT 'supplier_country' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE nullif(trim(supplier_country, ' '), '') IS NULL) AS BIGINT) AS missing_rows, CAST(count(DISTINCT nullif(trim(supplier_country, ' '), '')) AS BIGINT) AS distinct_values FROM sales_feed
