-- Lines landed, invalid and late lines per load date.
WITH o AS (
    SELECT CAST(LoadedAt AS DATE) AS load_date, CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS od FROM order_lines
)
SELECT load_date, CAST(COUNT(*) AS BIGINT) AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE od IS NULL) AS BIGINT) AS invalid_date_rows,
       CAST(COUNT(*) FILTER (WHERE load_date - od > 2) AS BIGINT) AS late_rows,
       CAST(MAX(load_date - od) AS INTEGER) AS max_lateness_days
FROM o GROUP BY 1
