-- rating_extremes: DuckDB statement of the job's result over the stored tables.
WITH rated AS (SELECT product_key, name AS product_name, rating FROM dim_product WHERE product_key <> 0 AND rating IS NOT NULL)
SELECT product_key, 'HIGHEST_RATING' AS label, product_name, rating FROM rated WHERE rating = (SELECT max(rating) FROM rated)
UNION ALL
SELECT product_key, 'LOWEST_RATING', product_name, rating FROM rated WHERE rating = (SELECT min(rating) FROM rated)
