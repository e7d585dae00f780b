-- Typed returns, repeats kept.
WITH rets AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate, TerritoryKey, ProductKey, ReturnQuantity
    FROM product_returns
)
SELECT * FROM rets
