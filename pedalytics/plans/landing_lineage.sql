-- Source name, year and load date recovered from each landed file path.
WITH f AS (
    SELECT SourceFile FROM order_lines UNION ALL SELECT SourceFile FROM product_returns
), g AS (SELECT SourceFile, COUNT(*) AS rows FROM f GROUP BY 1)
SELECT SourceFile,
       CASE WHEN regexp_full_match(SourceFile, '([^ /]+) ([0-9]{4})/[^/]+_([0-9]{4})_([0-9]{8})\.txt') THEN regexp_extract(SourceFile, '^([^ /]+) ([0-9]{4})/[^/]+_([0-9]{4})_([0-9]{8})\.txt$', 1) END AS source_name,
       CASE WHEN regexp_full_match(SourceFile, '([^ /]+) ([0-9]{4})/[^/]+_([0-9]{4})_([0-9]{8})\.txt') THEN CAST(regexp_extract(SourceFile, '^([^ /]+) ([0-9]{4})/[^/]+_([0-9]{4})_([0-9]{8})\.txt$', 2) AS INTEGER) END AS source_year,
       CASE WHEN regexp_full_match(SourceFile, '([^ /]+) ([0-9]{4})/[^/]+_([0-9]{4})_([0-9]{8})\.txt') THEN CAST(try_strptime(regexp_extract(SourceFile, '^([^ /]+) ([0-9]{4})/[^/]+_([0-9]{4})_([0-9]{8})\.txt$', 4), '%Y%m%d') AS DATE) END AS load_date,
       CAST(rows AS BIGINT) AS rows
FROM g
