-- merged_member_conflicts: DuckDB statement of the job's result over the stored tables.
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
)
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'name' AS attribute, CAST(count(DISTINCT store_name) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_name) > 1
UNION ALL
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'location' AS attribute, CAST(count(DISTINCT store_location) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_location) > 1
UNION ALL
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'city' AS attribute, CAST(count(DISTINCT store_city) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_city) > 1
UNION ALL
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'state' AS attribute, CAST(count(DISTINCT store_state) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_state) > 1
UNION ALL
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'country' AS attribute, CAST(count(DISTINCT store_country) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_country) > 1
UNION ALL
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'phone' AS attribute, CAST(count(DISTINCT store_phone) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_phone) > 1
UNION ALL
SELECT 'store' AS entity, store_name_key AS name_key, store_phone_key AS second_key, 'email' AS attribute, CAST(count(DISTINCT store_email) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (store_name_key = 'UNKNOWN' AND store_phone_key = 'UNKNOWN') GROUP BY store_name_key, store_phone_key HAVING count(DISTINCT store_email) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'name' AS attribute, CAST(count(DISTINCT supplier_name) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_name) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'contact' AS attribute, CAST(count(DISTINCT supplier_contact) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_contact) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'email' AS attribute, CAST(count(DISTINCT supplier_email) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_email) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'phone' AS attribute, CAST(count(DISTINCT supplier_phone) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_phone) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'address' AS attribute, CAST(count(DISTINCT supplier_address) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_address) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'city' AS attribute, CAST(count(DISTINCT supplier_city) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_city) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_name_key AS name_key, supplier_email_key AS second_key, 'country' AS attribute, CAST(count(DISTINCT supplier_country) AS BIGINT) AS distinct_values
FROM typed WHERE NOT (supplier_name_key = 'UNKNOWN' AND supplier_email_key = 'UNKNOWN') GROUP BY supplier_name_key, supplier_email_key HAVING count(DISTINCT supplier_country) > 1
