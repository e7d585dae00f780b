-- Products on at least one percent of sales lines, with their share.
WITH k AS (SELECT ProductKey FROM order_lines WHERE ProductKey IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM k)
SELECT ProductKey, CAST(COUNT(*) AS DOUBLE) / n AS approx_share FROM k, n GROUP BY ProductKey, n
HAVING CAST(COUNT(*) AS DOUBLE) / n >= 0.01
