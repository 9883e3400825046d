-- build_dim_date: DuckDB statement of the job's result over the stored tables.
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
dd_days AS (
  SELECT DISTINCT sale_date AS full_date FROM typed WHERE sale_date IS NOT NULL
),
dd AS (
  SELECT 0 AS date_key, CAST(NULL AS DATE) AS full_date, CAST(NULL AS INTEGER) AS day_of_month,
    CAST(NULL AS INTEGER) AS month_num, CAST(NULL AS VARCHAR) AS month_name, CAST(NULL AS INTEGER) AS quarter_num,
    CAST(NULL AS INTEGER) AS year_num, CAST(NULL AS INTEGER) AS week_of_year, CAST(NULL AS INTEGER) AS day_of_week,
    CAST(NULL AS VARCHAR) AS day_name, CAST(NULL AS BOOLEAN) AS is_weekend
  UNION ALL
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER), full_date,
    CAST(day(full_date) AS INTEGER), CAST(month(full_date) AS INTEGER), monthname(full_date),
    CAST(quarter(full_date) AS INTEGER), CAST(year(full_date) AS INTEGER), CAST(weekofyear(full_date) AS INTEGER),
    CAST(dayofweek(full_date) + 1 AS INTEGER), dayname(full_date), dayofweek(full_date) IN (0, 6)
  FROM dd_days
)
SELECT * FROM dd
