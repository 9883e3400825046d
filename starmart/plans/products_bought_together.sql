-- products_bought_together: DuckDB statement of the job's result over the stored tables.
WITH items AS (
  SELECT DISTINCT customer_key, date_key, product_key FROM fact_sales
  WHERE customer_key <> 0 AND date_key <> 0 AND product_key <> 0
), baskets AS (
  SELECT product_key, count(*) AS n FROM items GROUP BY product_key
), pairs AS (
  SELECT a.product_key AS product_a_key, b.product_key AS product_b_key, count(*) AS baskets_together
  FROM items a JOIN items b ON a.customer_key = b.customer_key AND a.date_key = b.date_key AND a.product_key < b.product_key
  GROUP BY ALL
)
SELECT product_a_key, product_b_key, baskets_together, a.n AS baskets_a, b.n AS baskets_b,
  baskets_together * CAST((SELECT count(*) FROM (SELECT DISTINCT customer_key, date_key FROM items)) AS DOUBLE)
    / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN baskets a ON a.product_key = product_a_key JOIN baskets b ON b.product_key = product_b_key
