-- stock_outlook: DuckDB statement of the job's result over the stored tables.
WITH dated AS (
  SELECT f.product_key, f.sale_quantity, d.full_date FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
  WHERE d.date_key <> 0 AND d.full_date IS NOT NULL
), latest AS (
  SELECT max(full_date) AS day FROM dated
), products AS (
  SELECT p.product_key, p.stock_quantity, greatest(p.expiry_date - (SELECT day FROM latest), 0) AS remaining, p.expiry_date,
    CAST(coalesce((SELECT sum(sale_quantity) FROM dated s WHERE s.product_key = p.product_key AND s.full_date >= (SELECT day FROM latest) - 89), 0) AS BIGINT) AS units_sold
  FROM dim_product p WHERE p.product_key <> 0
)
SELECT product_key, stock_quantity, units_sold,
  CASE WHEN units_sold > 0 THEN CAST(stock_quantity AS DOUBLE) * 90 / units_sold END AS days_left,
  CASE WHEN stock_quantity IS NOT NULL AND expiry_date IS NOT NULL
    THEN greatest(stock_quantity - CAST(greatest(units_sold, 0) AS DOUBLE) / 90 * remaining, 0) END AS unsold_at_expiry
FROM products
