-- customer_history_sales: DuckDB statement of the job's result over the stored tables.
WITH lines AS (
  SELECT id, sale_customer_id AS person, customer_age AS age, nullif(trim(customer_country, ' '), '') AS country,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day,
    nullif(trim(customer_first_name, ' '), '') AS first_name, nullif(trim(customer_last_name, ' '), '') AS last_name,
    nullif(trim(customer_email, ' '), '') AS email
  FROM sales_feed
), versions AS (
  SELECT * FROM lines WHERE person IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY person, day
    ORDER BY id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST
  ) = 1
), sales AS (
  SELECT f.sale_key, f.customer_key, f.sale_total_price, c.source_customer_id AS person, d.full_date
  FROM fact_sales f
  LEFT JOIN dim_customer c ON c.customer_key = f.customer_key AND f.customer_key <> 0
  LEFT JOIN dim_date d ON d.date_key = f.date_key AND f.date_key <> 0
), placed AS (
  SELECT s.*, v.country, v.age FROM sales s
  LEFT JOIN versions v ON v.person = s.person AND s.full_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY s.sale_key
    ORDER BY v.day <= s.full_date DESC, CASE WHEN v.day <= s.full_date THEN s.full_date - v.day ELSE v.day - s.full_date END
  ) = 1
)
SELECT country, age, count(*) AS orders_count, count(DISTINCT customer_key) FILTER (customer_key <> 0) AS customers,
  CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(18,2)) AS total_revenue
FROM placed GROUP BY country, age
