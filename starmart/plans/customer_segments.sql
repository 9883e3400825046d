-- customer_segments: DuckDB statement of the job's result over the stored tables.
WITH buyers AS (
  SELECT f.customer_key, max(d.full_date) AS latest, count(*) AS orders_count,
    CAST(coalesce(sum(f.sale_total_price), 0) AS DECIMAL(18,2)) AS total_revenue
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
  WHERE f.customer_key <> 0 AND d.date_key <> 0 AND d.full_date IS NOT NULL
  GROUP BY f.customer_key
), scored AS (
  -- rank() - 1 is the number of rows strictly before in the order
  SELECT customer_key, CAST(datediff('day', latest, max(latest) OVER ()) AS INTEGER) AS recency_days, orders_count, total_revenue,
    CAST(1 + (5 * (rank() OVER (ORDER BY latest) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY orders_count) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY total_revenue) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
  FROM buyers
)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM scored
