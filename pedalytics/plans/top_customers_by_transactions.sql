-- Top 10 customers by sales lines with full name and revenue.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
cust AS (
    SELECT CustomerKey, Prefix, FirstName, LastName, CASE WHEN regexp_full_match(trim(BirthDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(BirthDate), '%m/%d/%Y') AS DATE) END AS BirthDate, MaritalStatus,
           Gender, EmailAddress, AnnualIncome, TotalChildren, EducationLevel, Occupation, HomeOwner,
           concat_ws(' ', Prefix, FirstName, LastName) AS fullname
    FROM customers
)
SELECT s.CustomerKey AS customerkey, c.fullname,
       CAST(COUNT(s.OrderNumber) AS BIGINT) AS TotalTransactions,
       CAST(ROUND(ROUND(SUM(s.OrderQuantity * p.ProductPrice), 2), 0) AS DECIMAL(18,0)) AS Revenue
FROM sales s LEFT JOIN cust c ON c.CustomerKey = s.CustomerKey
LEFT JOIN products p ON p.ProductKey = s.ProductKey
GROUP BY s.CustomerKey, c.fullname
ORDER BY TotalTransactions DESC, customerkey NULLS FIRST LIMIT 10
