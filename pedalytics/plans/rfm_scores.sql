-- Recency, frequency, monetary value and 1-5 scores per buyer.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
)
, per AS (
    SELECT s.CustomerKey, MAX(s.OrderDate) AS last_order_date,
           COUNT(DISTINCT upper(trim(s.OrderNumber))) AS frequency,
           CAST(COALESCE(SUM(s.OrderQuantity * p.ProductPrice), 0) AS DECIMAL(22,4)) AS monetary
    FROM sales s LEFT JOIN products p ON p.ProductKey = s.ProductKey
    WHERE s.OrderDate IS NOT NULL AND s.CustomerKey IS NOT NULL GROUP BY 1
), r AS (
    SELECT *, CAST(DATE '2022-06-30' - last_order_date AS INTEGER) AS recency_days FROM per
)
SELECT CustomerKey, last_order_date, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency) - 1) / COUNT(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary) - 1) / COUNT(*) OVER ()) AS INTEGER) AS m_score
FROM r
