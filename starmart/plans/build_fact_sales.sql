-- build_fact_sales: DuckDB statement of the job's result over the stored tables.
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
),
dsl_latest AS (
  SELECT source_seller_id, seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email, seller_country AS country, seller_postal_code AS postal_code,
    row_number() OVER (PARTITION BY source_seller_id ORDER BY sale_date DESC NULLS LAST, id DESC NULLS LAST, seller_first_name DESC NULLS LAST, seller_last_name DESC NULLS LAST, seller_email DESC NULLS LAST, seller_country DESC NULLS LAST, seller_postal_code DESC NULLS LAST) AS rn
  FROM typed WHERE source_seller_id IS NOT NULL
),
dsl AS (
  SELECT CAST(0 AS BIGINT) AS seller_key, CAST(NULL AS BIGINT) AS source_seller_id, 'UNKNOWN' AS first_name, 'UNKNOWN' AS last_name, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS postal_code
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY source_seller_id) AS BIGINT) AS seller_key, source_seller_id, first_name, last_name, email, country, postal_code
  FROM dsl_latest WHERE rn = 1
),
dp_latest AS (
  SELECT source_product_id, product_name AS name, product_category AS category, product_price AS price, product_quantity AS stock_quantity, product_weight AS weight, product_color AS color, product_size AS size, product_brand AS brand, product_material AS material, product_description AS description, product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date, product_expiry_date AS expiry_date,
    row_number() OVER (PARTITION BY source_product_id ORDER BY sale_date DESC NULLS LAST, id DESC NULLS LAST, product_name DESC NULLS LAST, product_category DESC NULLS LAST, product_price DESC NULLS LAST, product_quantity DESC NULLS LAST, product_weight DESC NULLS LAST, product_color DESC NULLS LAST, product_size DESC NULLS LAST, product_brand DESC NULLS LAST, product_material DESC NULLS LAST, product_description DESC NULLS LAST, product_rating DESC NULLS LAST, product_reviews DESC NULLS LAST, product_release_date DESC NULLS LAST, product_expiry_date DESC NULLS LAST) AS rn
  FROM typed WHERE source_product_id IS NOT NULL
),
dp AS (
  SELECT CAST(0 AS BIGINT) AS product_key, CAST(NULL AS BIGINT) AS source_product_id, 'UNKNOWN' AS name, 'UNKNOWN' AS category, CAST(NULL AS DECIMAL(12,2)) AS price, CAST(NULL AS INTEGER) AS stock_quantity, CAST(NULL AS DECIMAL(10,2)) AS weight, CAST(NULL AS VARCHAR) AS color, CAST(NULL AS VARCHAR) AS size, CAST(NULL AS VARCHAR) AS brand, CAST(NULL AS VARCHAR) AS material, CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DECIMAL(3,1)) AS rating, CAST(NULL AS INTEGER) AS reviews, CAST(NULL AS DATE) AS release_date, CAST(NULL AS DATE) AS expiry_date
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY source_product_id) AS BIGINT) AS product_key, source_product_id, name, category, price, stock_quantity, weight, color, size, brand, material, description, rating, reviews, release_date, expiry_date
  FROM dp_latest WHERE rn = 1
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
  SELECT CAST(0 AS BIGINT) AS store_key, 'UNKNOWN' AS name, CAST(NULL AS VARCHAR) AS location, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS country, 'UNKNOWN' AS phone, CAST(NULL AS VARCHAR) AS email, 'UNKNOWN' AS store_name_key, 'UNKNOWN' AS store_phone_key
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY store_name_key, store_phone_key) AS BIGINT) AS store_key, name, location, city, state, country, phone, email, store_name_key, store_phone_key
  FROM dst_groups
),
dsp_groups AS (
  SELECT supplier_name_key, supplier_email_key,
    arg_min(supplier_name, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_name)) FILTER (WHERE supplier_name IS NOT NULL) AS name,
    arg_min(supplier_contact, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_contact)) FILTER (WHERE supplier_contact IS NOT NULL) AS contact,
    arg_min(supplier_email, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_email)) FILTER (WHERE supplier_email IS NOT NULL) AS email,
    arg_min(supplier_phone, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_phone)) FILTER (WHERE supplier_phone IS NOT NULL) AS phone,
    arg_min(supplier_address, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_address)) FILTER (WHERE supplier_address IS NOT NULL) AS address,
    arg_min(supplier_city, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_city)) FILTER (WHERE supplier_city IS NOT NULL) AS city,
    arg_min(supplier_country, (CASE WHEN id IS NULL THEN 0 ELSE 1 END, coalesce(id, 0), supplier_country)) FILTER (WHERE supplier_country IS NOT NULL) AS country
  FROM typed
  WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN')
  GROUP BY supplier_name_key, supplier_email_key
),
dsp AS (
  SELECT CAST(0 AS BIGINT) AS supplier_key, 'UNKNOWN' AS name, CAST(NULL AS VARCHAR) AS contact, 'UNKNOWN' AS email, CAST(NULL AS VARCHAR) AS phone, CAST(NULL AS VARCHAR) AS address, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS country, 'UNKNOWN' AS supplier_name_key, 'UNKNOWN' AS supplier_email_key
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY supplier_name_key, supplier_email_key) AS BIGINT) AS supplier_key, name, contact, email, phone, address, city, country, supplier_name_key, supplier_email_key
  FROM dsp_groups
),
keyed AS (
  SELECT t.id AS source_sale_id,
    CAST(coalesce(c.customer_key, 0) AS BIGINT) AS customer_key,
    CAST(coalesce(s.seller_key, 0) AS BIGINT) AS seller_key,
    CAST(coalesce(p.product_key, 0) AS BIGINT) AS product_key,
    CAST(coalesce(st.store_key, 0) AS BIGINT) AS store_key,
    CAST(coalesce(sp.supplier_key, 0) AS BIGINT) AS supplier_key,
    CAST(coalesce(year(t.sale_date) * 10000 + month(t.sale_date) * 100 + day(t.sale_date), 0) AS INTEGER) AS date_key,
    t.sale_quantity, t.sale_total_price
  FROM typed t
  LEFT JOIN dc c ON c.customer_key <> 0 AND c.source_customer_id = t.source_customer_id
  LEFT JOIN dsl s ON s.seller_key <> 0 AND s.source_seller_id = t.source_seller_id
  LEFT JOIN dp p ON p.product_key <> 0 AND p.source_product_id = t.source_product_id
  LEFT JOIN dst st ON st.store_key <> 0 AND st.store_name_key = t.store_name_key AND st.store_phone_key = t.store_phone_key
  LEFT JOIN dsp sp ON sp.supplier_key <> 0 AND sp.supplier_name_key = t.supplier_name_key AND sp.supplier_email_key = t.supplier_email_key
),
fs AS (
  SELECT CAST(row_number() OVER (ORDER BY source_sale_id NULLS FIRST, customer_key, seller_key, product_key,
      store_key, supplier_key, date_key, sale_quantity NULLS FIRST, sale_total_price NULLS FIRST) AS BIGINT) AS sale_key, *
  FROM keyed
)
SELECT * FROM fs
