-- similar_member_names: DuckDB statement of the job's result over the stored tables.
WITH names AS (
  SELECT 'store' AS entity, nullif(trim(store_name, ' '), '') AS name FROM sales_feed
  UNION ALL
  SELECT 'supplier', nullif(trim(supplier_name, ' '), '') FROM sales_feed
), counted AS (
  SELECT entity, name, count(*) AS n FROM names WHERE name IS NOT NULL AND name <> 'UNKNOWN' GROUP BY ALL
), pairs AS (
  SELECT a.entity, a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b,
    CASE WHEN lower(a.name) = lower(b.name) THEN 0 ELSE levenshtein(lower(a.name), lower(b.name)) END AS distance
  FROM counted a JOIN counted b ON a.entity = b.entity AND a.name < b.name
)
SELECT entity, name_a, name_b, CAST(distance AS INTEGER) AS distance, rows_a, rows_b FROM pairs WHERE distance <= 2
