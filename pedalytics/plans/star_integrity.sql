-- Duplicate dimension keys and unmatched fact keys per relationship.
WITH sales AS (
    SELECT CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(trim(StockDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(StockDate), '%m/%d/%Y') AS DATE) END AS StockDate,
           OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity
    FROM order_lines
),
rets AS (
    SELECT CASE WHEN regexp_full_match(trim(ReturnDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ReturnDate), '%m/%d/%Y') AS DATE) END AS ReturnDate, TerritoryKey, ProductKey, ReturnQuantity
    FROM product_returns
),
ledger AS (
    SELECT OrderDate AS TransactionDate, OrderNumber, ProductKey, CustomerKey,
           TerritoryKey AS SalesTerritoryKey, OrderLineItem, OrderQuantity AS Quantity,
           'Purchase' AS TransactionType, CAST(NULL AS DATE) AS ReturnDate, 0 AS ReturnQuantity,
           StockDate, OrderQuantity AS NetQuantity
    FROM sales
    UNION ALL
    SELECT ReturnDate, CAST(NULL AS VARCHAR), ProductKey, CAST(NULL AS BIGINT), TerritoryKey,
           CAST(NULL AS INTEGER), 0, 'Return', ReturnDate, ReturnQuantity, CAST(NULL AS DATE),
           -ReturnQuantity
    FROM rets
),
cal AS (
    SELECT CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END AS Date FROM calendar_days
),
hier AS (
    SELECT p.ProductKey, p.ProductName, p.ProductPrice, p.ProductCost, p.ProductSubcategoryKey,
           sc.SubcategoryName, c.ProductCategoryKey, c.CategoryName
    FROM products p
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    JOIN product_categories c ON c.ProductCategoryKey = sc.ProductCategoryKey
)
SELECT 'product' AS relationship,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT k FROM (SELECT ProductKey AS k FROM hier) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1)) AS duplicate_dim_keys,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT k, COUNT(*) AS n FROM (SELECT ProductKey AS k FROM ledger) GROUP BY k) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT ProductKey AS k FROM hier) d WHERE d.k = f.k)) AS orphan_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT k FROM (SELECT ProductKey AS k FROM ledger)) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT ProductKey AS k FROM hier) d WHERE d.k = f.k)) AS orphan_keys,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT ProductKey AS k FROM ledger) WHERE k IS NULL) AS null_rows
UNION ALL
SELECT 'customer' AS relationship,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT k FROM (SELECT CustomerKey AS k FROM customers) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1)) AS duplicate_dim_keys,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT k, COUNT(*) AS n FROM (SELECT CustomerKey AS k FROM ledger) GROUP BY k) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT CustomerKey AS k FROM customers) d WHERE d.k = f.k)) AS orphan_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT k FROM (SELECT CustomerKey AS k FROM ledger)) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT CustomerKey AS k FROM customers) d WHERE d.k = f.k)) AS orphan_keys,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT CustomerKey AS k FROM ledger) WHERE k IS NULL) AS null_rows
UNION ALL
SELECT 'territory' AS relationship,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT k FROM (SELECT SalesTerritoryKey AS k FROM territories) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1)) AS duplicate_dim_keys,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT k, COUNT(*) AS n FROM (SELECT SalesTerritoryKey AS k FROM ledger) GROUP BY k) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT SalesTerritoryKey AS k FROM territories) d WHERE d.k = f.k)) AS orphan_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT k FROM (SELECT SalesTerritoryKey AS k FROM ledger)) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT SalesTerritoryKey AS k FROM territories) d WHERE d.k = f.k)) AS orphan_keys,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT SalesTerritoryKey AS k FROM ledger) WHERE k IS NULL) AS null_rows
UNION ALL
SELECT 'calendar' AS relationship,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT k FROM (SELECT Date AS k FROM cal) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1)) AS duplicate_dim_keys,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT k, COUNT(*) AS n FROM (SELECT TransactionDate AS k FROM ledger) GROUP BY k) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT Date AS k FROM cal) d WHERE d.k = f.k)) AS orphan_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT k FROM (SELECT TransactionDate AS k FROM ledger)) f WHERE f.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT Date AS k FROM cal) d WHERE d.k = f.k)) AS orphan_keys,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT TransactionDate AS k FROM ledger) WHERE k IS NULL) AS null_rows
