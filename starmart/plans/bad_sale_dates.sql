-- bad_sale_dates: DuckDB statement of the job's result over the stored tables.
SELECT sale_date AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM sales_feed
WHERE sale_date IS NOT NULL AND (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL
GROUP BY sale_date
