-- product_price_history: DuckDB statement of the job's result over the stored tables.
WITH sales AS (
  SELECT id, sale_product_id AS source_product_id, product_price, sale_quantity,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM sales_feed
), priced AS (
  SELECT source_product_id, day, product_price AS price FROM sales
  WHERE source_product_id IS NOT NULL AND day IS NOT NULL AND product_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_product_id, day ORDER BY id DESC NULLS LAST, product_price DESC) = 1
), changes AS (
  SELECT *, lag(price) OVER (PARTITION BY source_product_id ORDER BY day) AS previous_price FROM priced
  QUALIFY previous_price IS NULL OR previous_price <> price
), periods AS (
  SELECT source_product_id, day AS valid_from, price, previous_price,
    CAST(lead(day) OVER (PARTITION BY source_product_id ORDER BY day) - 1 AS DATE) AS valid_to
  FROM changes
)
SELECT p.source_product_id, p.valid_from, p.valid_to, p.price, p.previous_price, count(*) AS sale_lines,
  CAST(coalesce(sum(s.sale_quantity), 0) AS BIGINT) AS units_sold
FROM periods p JOIN sales s ON s.source_product_id = p.source_product_id AND s.day >= p.valid_from AND (p.valid_to IS NULL OR s.day <= p.valid_to)
GROUP BY ALL
