-- resolve_duplicate_members: DuckDB statement of the job's result over the stored tables.
WITH RECURSIVE lines AS (
  SELECT 'store' AS entity, coalesce(nullif(trim(store_name, ' '), ''), 'UNKNOWN') AS name_key,
    coalesce(nullif(trim(store_phone, ' '), ''), 'UNKNOWN') AS second_key, nullif(trim(store_email, ' '), '') AS contact, sale_total_price
  FROM sales_feed
  UNION ALL
  SELECT 'supplier', coalesce(nullif(trim(supplier_name, ' '), ''), 'UNKNOWN'),
    coalesce(nullif(trim(supplier_email, ' '), ''), 'UNKNOWN'), nullif(trim(supplier_phone, ' '), ''), sale_total_price
  FROM sales_feed
), identities AS MATERIALIZED (
  SELECT entity, name_key, second_key, contact, count(*) AS feed_rows, coalesce(sum(sale_total_price), 0) AS revenue,
    row_number() OVER (ORDER BY entity, name_key, second_key, contact) AS id
  FROM lines GROUP BY entity, name_key, second_key, contact
), links AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM identities a JOIN identities b
    ON a.entity = b.entity AND a.second_key = b.second_key AND a.second_key <> 'UNKNOWN'
  UNION
  SELECT a.id, b.id FROM identities a JOIN identities b ON a.entity = b.entity AND a.contact = b.contact
), reached AS (
  SELECT id, id AS other FROM identities
  UNION
  SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
), roots AS (
  SELECT id, min(other) AS root FROM reached GROUP BY id
), grouped AS (
  SELECT i.*, r.root FROM identities i JOIN roots r USING (id)
), mains AS (
  SELECT root, name_key AS main_name_key, second_key AS main_second_key FROM grouped
  QUALIFY row_number() OVER (PARTITION BY root ORDER BY feed_rows DESC, name_key, second_key, contact NULLS LAST) = 1
), totals AS (
  SELECT root, count(DISTINCT (name_key, second_key)) AS group_members, CAST(sum(revenue) AS DECIMAL(18,2)) AS group_revenue
  FROM grouped GROUP BY root
)
SELECT entity, name_key, second_key, contact, main_name_key, main_second_key, group_members, group_revenue
FROM grouped JOIN mains USING (root) JOIN totals USING (root)
