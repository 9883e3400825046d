-- build_dim_store: DuckDB statement of the job's result over the stored tables.
WITH typed AS (
  SELECT
    id,
    nullif(trim(customer_first_name, ' '), '') AS customer_first_name,
    nullif(trim(customer_last_name, ' '), '') AS customer_last_name,
    customer_age,
    nullif(trim(customer_email, ' '), '') AS customer_email,
    nullif(trim(customer_country, ' '), '') AS customer_country,
    nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code,
    nullif(trim(customer_pet_type, ' '), '') AS customer_pet_type,
    nullif(trim(customer_pet_name, ' '), '') AS customer_pet_name,
    nullif(trim(customer_pet_breed, ' '), '') AS customer_pet_breed,
    nullif(trim(seller_first_name, ' '), '') AS seller_first_name,
    nullif(trim(seller_last_name, ' '), '') AS seller_last_name,
    nullif(trim(seller_email, ' '), '') AS seller_email,
    nullif(trim(seller_country, ' '), '') AS seller_country,
    nullif(trim(seller_postal_code, ' '), '') AS seller_postal_code,
    nullif(trim(product_name, ' '), '') AS product_name,
    nullif(trim(product_category, ' '), '') AS product_category,
    product_price,
    product_quantity,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    sale_customer_id AS source_customer_id,
    sale_seller_id AS source_seller_id,
    sale_product_id AS source_product_id,
    sale_quantity,
    sale_total_price,
    nullif(trim(store_name, ' '), '') AS store_name,
    nullif(trim(store_location, ' '), '') AS store_location,
    nullif(trim(store_city, ' '), '') AS store_city,
    nullif(trim(store_state, ' '), '') AS store_state,
    nullif(trim(store_country, ' '), '') AS store_country,
    nullif(trim(store_phone, ' '), '') AS store_phone,
    nullif(trim(store_email, ' '), '') AS store_email,
    nullif(trim(pet_category, ' '), '') AS pet_category,
    product_weight,
    nullif(trim(product_color, ' '), '') AS product_color,
    nullif(trim(product_size, ' '), '') AS product_size,
    nullif(trim(product_brand, ' '), '') AS product_brand,
    nullif(trim(product_material, ' '), '') AS product_material,
    nullif(trim(product_description, ' '), '') AS product_description,
    product_rating,
    product_reviews,
    CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    nullif(trim(supplier_name, ' '), '') AS supplier_name,
    nullif(trim(supplier_contact, ' '), '') AS supplier_contact,
    nullif(trim(supplier_email, ' '), '') AS supplier_email,
    nullif(trim(supplier_phone, ' '), '') AS supplier_phone,
    nullif(trim(supplier_address, ' '), '') AS supplier_address,
    nullif(trim(supplier_city, ' '), '') AS supplier_city,
    nullif(trim(supplier_country, ' '), '') AS supplier_country,
    coalesce(nullif(trim(store_name, ' '), ''), 'UNKNOWN') AS store_name_key,
    coalesce(nullif(trim(store_phone, ' '), ''), 'UNKNOWN') AS store_phone_key,
    coalesce(nullif(trim(supplier_name, ' '), ''), 'UNKNOWN') AS supplier_name_key,
    coalesce(nullif(trim(supplier_email, ' '), ''), 'UNKNOWN') AS supplier_email_key
  FROM sales_feed
),
dst_groups AS (
  SELECT store_name_key, store_phone_key,
    arg_min(store_name, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_name)) FILTER (WHERE store_name IS NOT NULL) AS name,
    arg_min(store_location, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_location)) FILTER (WHERE store_location IS NOT NULL) AS location,
    arg_min(store_city, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_city)) FILTER (WHERE store_city IS NOT NULL) AS city,
    arg_min(store_state, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_state)) FILTER (WHERE store_state IS NOT NULL) AS state,
    arg_min(store_country, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_country)) FILTER (WHERE store_country IS NOT NULL) AS country,
    arg_min(store_phone, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_phone)) FILTER (WHERE store_phone IS NOT NULL) AS phone,
    arg_min(store_email, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), store_email)) FILTER (WHERE store_email IS NOT NULL) AS email
  FROM typed
  WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN')
  GROUP BY store_name_key, store_phone_key
),
dst AS (
  SELECT CAST(0 AS BIGINT) AS store_key, 'UNKNOWN' AS name, CAST(NULL AS VARCHAR) AS location, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS country, 'UNKNOWN' AS phone, CAST(NULL AS VARCHAR) AS email
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY store_name_key, store_phone_key) AS BIGINT) AS store_key, name, location, city, state, country, phone, email
  FROM dst_groups
)
SELECT * FROM dst
