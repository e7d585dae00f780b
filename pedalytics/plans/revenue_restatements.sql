-- Revenue of each order month as known at the end of every month since.
WITH months AS (
    SELECT CAST(unnest(generate_series(
        (SELECT date_trunc('month', least(MIN(LoadedAt), MIN(CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END))) FROM order_lines),
        (SELECT date_trunc('month', MAX(LoadedAt)) FROM order_lines), INTERVAL 1 MONTH)) AS DATE) AS known_month
),
known AS (
    SELECT m.known_month, l.ProductKey, l.OrderQuantity, CASE WHEN regexp_full_match(trim(l.OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.OrderDate), '%m/%d/%Y') AS DATE) END AS day
    FROM months m JOIN order_lines l ON l.LoadedAt < m.known_month + INTERVAL 1 MONTH
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY m.known_month, upper(trim(l.OrderNumber)), l.OrderLineItem
        ORDER BY l.LoadedAt DESC, l.OrderQuantity DESC NULLS LAST, l.ProductKey DESC NULLS LAST, day DESC NULLS LAST) = 1
),
monthly AS (
    SELECT CAST(date_trunc('month', k.day) AS DATE) AS order_month, k.known_month, COUNT(*) AS lines,
           COALESCE(SUM(k.OrderQuantity * p.ProductPrice), 0) AS revenue
    FROM known k LEFT JOIN products p ON p.ProductKey = k.ProductKey
    WHERE date_trunc('month', k.day) <= k.known_month
    GROUP BY ALL
)
SELECT a.order_month, a.known_month, a.lines, a.revenue, a.revenue - b.revenue AS change
FROM monthly a LEFT JOIN monthly b ON b.order_month = a.order_month AND b.known_month = a.known_month - INTERVAL 1 MONTH
