-- customer_cohorts: DuckDB statement of the job's result over the stored tables.
WITH buys AS (
  SELECT f.customer_key, CAST(date_trunc('month', d.full_date) AS DATE) AS m, f.sale_total_price AS p
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
  WHERE f.customer_key <> 0 AND d.date_key <> 0 AND d.full_date IS NOT NULL
), firsts AS (SELECT customer_key, min(m) AS c FROM buys GROUP BY customer_key)
SELECT c AS cohort_month, m AS sale_month, CAST(datediff('month', c, m) AS INTEGER) AS months_since,
  (SELECT count(*) FROM firsts g WHERE g.c = firsts.c) AS cohort_size, count(DISTINCT customer_key) AS active_customers,
  count(DISTINCT customer_key) / (SELECT count(*) FROM firsts g WHERE g.c = firsts.c) AS retention,
  CAST(coalesce(sum(p), 0) AS DECIMAL(18,2)) AS total_revenue
FROM buys JOIN firsts USING (customer_key) GROUP BY c, m
