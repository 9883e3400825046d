-- build_dim_customer: DuckDB statement of the job's result over the stored tables.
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
dc_latest AS (
  SELECT source_customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed, pet_category AS pet_category,
    row_number() OVER (PARTITION BY source_customer_id ORDER BY sale_date DESC NULLS LAST, id DESC NULLS LAST, customer_first_name DESC NULLS LAST, customer_last_name DESC NULLS LAST, customer_age DESC NULLS LAST, customer_email DESC NULLS LAST, customer_country DESC NULLS LAST, customer_postal_code DESC NULLS LAST, customer_pet_type DESC NULLS LAST, customer_pet_name DESC NULLS LAST, customer_pet_breed DESC NULLS LAST, pet_category DESC NULLS LAST) AS rn
  FROM typed WHERE source_customer_id IS NOT NULL
),
dc AS (
  SELECT CAST(0 AS BIGINT) AS customer_key, CAST(NULL AS BIGINT) AS source_customer_id, 'UNKNOWN' AS first_name, 'UNKNOWN' AS last_name, CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS postal_code, CAST(NULL AS VARCHAR) AS pet_type, CAST(NULL AS VARCHAR) AS pet_name, CAST(NULL AS VARCHAR) AS pet_breed, CAST(NULL AS VARCHAR) AS pet_category
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY source_customer_id) AS BIGINT) AS customer_key, source_customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed, pet_category
  FROM dc_latest WHERE rn = 1
)
SELECT * FROM dc
