-- Buyers and revenue by age band and gender.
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
),
per AS (
    SELECT s.CustomerKey, COUNT(*) AS lines, SUM(s.OrderQuantity * p.ProductPrice) AS rev
    FROM sales s LEFT JOIN products p ON p.ProductKey = s.ProductKey WHERE s.CustomerKey IS NOT NULL GROUP BY 1
)
, c AS (
    SELECT CustomerKey, Gender, year(DATE '2022-06-30') - year(BirthDate) - CASE WHEN 6 < month(BirthDate) OR (6 = month(BirthDate) AND 30 < day(BirthDate)) THEN 1 ELSE 0 END AS age FROM cust
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       c.Gender, CAST(COUNT(*) AS BIGINT) AS buyers, CAST(COALESCE(SUM(per.rev), 0) AS DECIMAL(22,4)) AS revenue
FROM per JOIN c ON c.CustomerKey = per.CustomerKey GROUP BY 1, 2
