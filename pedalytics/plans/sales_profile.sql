-- Count, mean, sample stddev, min and max per sales column.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
)
SELECT 'OrderNumber' AS column_name, CAST(COUNT(OrderNumber) AS BIGINT) AS value_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN(OrderNumber) AS min_value, MAX(OrderNumber) AS max_value FROM sales
UNION ALL
SELECT 'ProductKey' AS column_name, CAST(COUNT(ProductKey) AS BIGINT) AS value_count, CAST(AVG(ProductKey) AS DOUBLE) AS mean, CAST(STDDEV_SAMP(ProductKey) AS DOUBLE) AS stddev, CAST(MIN(ProductKey) AS VARCHAR) AS min_value, CAST(MAX(ProductKey) AS VARCHAR) AS max_value FROM sales
UNION ALL
SELECT 'CustomerKey' AS column_name, CAST(COUNT(CustomerKey) AS BIGINT) AS value_count, CAST(AVG(CustomerKey) AS DOUBLE) AS mean, CAST(STDDEV_SAMP(CustomerKey) AS DOUBLE) AS stddev, CAST(MIN(CustomerKey) AS VARCHAR) AS min_value, CAST(MAX(CustomerKey) AS VARCHAR) AS max_value FROM sales
UNION ALL
SELECT 'TerritoryKey' AS column_name, CAST(COUNT(TerritoryKey) AS BIGINT) AS value_count, CAST(AVG(TerritoryKey) AS DOUBLE) AS mean, CAST(STDDEV_SAMP(TerritoryKey) AS DOUBLE) AS stddev, CAST(MIN(TerritoryKey) AS VARCHAR) AS min_value, CAST(MAX(TerritoryKey) AS VARCHAR) AS max_value FROM sales
UNION ALL
SELECT 'OrderLineItem' AS column_name, CAST(COUNT(OrderLineItem) AS BIGINT) AS value_count, CAST(AVG(OrderLineItem) AS DOUBLE) AS mean, CAST(STDDEV_SAMP(OrderLineItem) AS DOUBLE) AS stddev, CAST(MIN(OrderLineItem) AS VARCHAR) AS min_value, CAST(MAX(OrderLineItem) AS VARCHAR) AS max_value FROM sales
UNION ALL
SELECT 'OrderQuantity' AS column_name, CAST(COUNT(OrderQuantity) AS BIGINT) AS value_count, CAST(AVG(OrderQuantity) AS DOUBLE) AS mean, CAST(STDDEV_SAMP(OrderQuantity) AS DOUBLE) AS stddev, CAST(MIN(OrderQuantity) AS VARCHAR) AS min_value, CAST(MAX(OrderQuantity) AS VARCHAR) AS max_value FROM sales
