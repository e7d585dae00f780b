-- List-price changes per product with the days each price was in force.
WITH entries AS (
    SELECT ProductKey, valid_from, ListPrice FROM (
        SELECT ProductKey, CASE WHEN regexp_full_match(trim(PriceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(PriceDate), '%m/%d/%Y') AS DATE) END AS valid_from, ListPrice, LoadedAt
        FROM product_price_lists WHERE ListPrice IS NOT NULL
    ) WHERE valid_from IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ProductKey, valid_from ORDER BY LoadedAt DESC, ListPrice DESC) = 1
),
changes AS (
    SELECT ProductKey, valid_from, ListPrice AS list_price,
           LAG(ListPrice) OVER (PARTITION BY ProductKey ORDER BY valid_from) AS previous_price
    FROM entries
    QUALIFY previous_price IS NULL OR previous_price <> list_price
),
history AS (
    SELECT ProductKey, valid_from,
           CAST(LEAD(valid_from) OVER (PARTITION BY ProductKey ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
           list_price, previous_price
    FROM changes
)
SELECT * FROM history
