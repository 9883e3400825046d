-- mart_product_quality: DuckDB statement of the job's result over the stored tables.
WITH scores AS (
  SELECT d.product_key, d.name AS product_name, d.category AS product_category,
    CAST(coalesce(d.rating, 0) AS DECIMAL(5,2)) AS avg_rating, CAST(coalesce(d.reviews, 0) AS BIGINT) AS reviews_count,
    CAST(coalesce(f.qty, 0) AS BIGINT) AS sold_quantity
  FROM dim_product d LEFT JOIN (SELECT product_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY product_key) f ON f.product_key = d.product_key
),
score_stats AS (
  SELECT max(avg_rating) AS top_rating, min(avg_rating) AS low_rating, max(reviews_count) AS top_reviews,
    round(coalesce(CASE WHEN isnan(corr(CAST(avg_rating AS DOUBLE), CAST(sold_quantity AS DOUBLE))) THEN NULL
      ELSE corr(CAST(avg_rating AS DOUBLE), CAST(sold_quantity AS DOUBLE)) END, 0), 10) AS corr
  FROM scores
),
quality_mart AS (
  SELECT s.product_key, s.product_name, s.product_category, s.avg_rating, s.reviews_count, s.sold_quantity,
    CAST(st.corr AS DOUBLE) AS rating_sales_corr,
    concat_ws(',', CASE WHEN s.avg_rating = st.top_rating THEN 'HIGHEST_RATING' END,
      CASE WHEN s.avg_rating = st.low_rating THEN 'LOWEST_RATING' END,
      CASE WHEN s.reviews_count = st.top_reviews THEN 'MOST_REVIEWS' END) AS quality_label
  FROM scores s, score_stats st
)
SELECT * FROM quality_mart
