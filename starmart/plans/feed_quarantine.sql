-- feed_quarantine: DuckDB statement of the job's result over the stored tables.
WITH r AS (
  SELECT id, sale_date,
    nullif(trim(sale_date, ' '), '') IS NULL AS no_date,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS parsed,
    sale_customer_id, sale_product_id, sale_total_price
  FROM sales_feed
),
q AS (
  SELECT id, sale_date, list_filter([
    CASE WHEN no_date THEN 'no_sale_date' END,
    CASE WHEN NOT no_date AND parsed IS NULL THEN 'bad_sale_date' END,
    CASE WHEN sale_customer_id IS NULL THEN 'no_customer' END,
    CASE WHEN sale_product_id IS NULL THEN 'no_product' END,
    CASE WHEN sale_total_price IS NULL THEN 'no_amount' END,
    CASE WHEN sale_total_price < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT id, sale_date, reasons FROM q WHERE len(reasons) > 0
