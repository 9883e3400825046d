-- mart_limit_preview: DuckDB statement of the job's result over the stored tables.
WITH products_mart AS (
  SELECT product_key, product_name, product_category, total_revenue, total_sales_qty,
    CAST(row_number() OVER (ORDER BY total_sales_qty DESC, product_key) AS BIGINT) AS sales_rank, avg_rating, reviews_count
  FROM (
    SELECT d.product_key, d.name AS product_name, d.category AS product_category,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.qty, 0) AS BIGINT) AS total_sales_qty,
      CAST(coalesce(d.rating, 0) AS DECIMAL(5,2)) AS avg_rating, CAST(coalesce(d.reviews, 0) AS BIGINT) AS reviews_count
    FROM dim_product d LEFT JOIN (SELECT product_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY product_key) f ON f.product_key = d.product_key
  ) m
), customers_mart AS (
  SELECT customer_key, customer_full_name, customer_country, total_purchase_amount, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(NULL AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_purchase_amount) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_purchase_amount) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_check,
    CAST(row_number() OVER (ORDER BY total_purchase_amount DESC, customer_key) AS BIGINT) AS spend_rank
  FROM (
    SELECT d.customer_key, d.first_name || ' ' || d.last_name AS customer_full_name, d.country AS customer_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_purchase_amount, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count
    FROM dim_customer d LEFT JOIN (SELECT customer_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY customer_key) f ON f.customer_key = d.customer_key
  ) m
), time_mart AS (
  SELECT year_num, month_num, month_name, total_revenue, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_amount,
    period_start, period_end
  FROM (
    SELECT d.year_num, d.month_num, max(d.month_name) AS month_name,
      CAST(coalesce(sum(f.rev), 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS orders_count,
      min(d.full_date) AS period_start, max(d.full_date) AS period_end
    FROM dim_date d LEFT JOIN (SELECT date_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY date_key) f ON f.date_key = d.date_key
    WHERE d.date_key <> 0 AND d.full_date IS NOT NULL
    GROUP BY d.year_num, d.month_num
  ) m
), stores_mart AS (
  SELECT store_key, store_name, store_city, store_country, total_revenue, orders_count,
    CASE WHEN coalesce(orders_count, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (orders_count)) // (2 * (orders_count))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_check,
    CAST(row_number() OVER (ORDER BY total_revenue DESC, store_key) AS BIGINT) AS revenue_rank
  FROM (
    SELECT d.store_key, d.name AS store_name, d.city AS store_city, d.country AS store_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count
    FROM dim_store d LEFT JOIN (SELECT store_key, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n FROM fact_sales GROUP BY store_key) f ON f.store_key = d.store_key
  ) m
), suppliers_mart AS (
  SELECT supplier_key, supplier_name, supplier_country, total_revenue,
    CASE WHEN coalesce(priced_lines, 0) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((price_sum) * 100 AS HUGEINT)) * ((2 * abs(CAST((price_sum) * 100 AS HUGEINT)) + (priced_lines)) // (2 * (priced_lines))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_product_price,
    orders_count,
    CAST(row_number() OVER (ORDER BY total_revenue DESC, supplier_key) AS BIGINT) AS revenue_rank
  FROM (
    SELECT d.supplier_key, d.name AS supplier_name, d.country AS supplier_country,
      CAST(coalesce(f.rev, 0) AS DECIMAL(18,2)) AS total_revenue, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_count,
      f.price_sum, f.priced_lines
    FROM dim_supplier d LEFT JOIN (
      SELECT fs.supplier_key, sum(fs.sale_total_price) AS rev, count(*) AS n,
        sum(p.price) AS price_sum, count(p.price) AS priced_lines
      FROM fact_sales fs LEFT JOIN dim_product p ON p.product_key = fs.product_key
      GROUP BY fs.supplier_key
    ) f ON f.supplier_key = d.supplier_key
  ) m
), scores AS (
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
SELECT 'mart_sales_by_products' AS mart, CAST(least(10, count(*)) AS BIGINT) AS preview_rows FROM products_mart
UNION ALL SELECT 'mart_sales_by_customers', CAST(least(10, count(*)) AS BIGINT) FROM customers_mart
UNION ALL SELECT 'mart_sales_by_time', CAST(least(12, count(*)) AS BIGINT) FROM time_mart
UNION ALL SELECT 'mart_sales_by_stores', CAST(least(10, count(*)) AS BIGINT) FROM stores_mart
UNION ALL SELECT 'mart_sales_by_suppliers', CAST(least(10, count(*)) AS BIGINT) FROM suppliers_mart
UNION ALL SELECT 'mart_product_quality', CAST(least(10, count(*)) AS BIGINT) FROM quality_mart
