-- Top 10 base products by summed catalogue margin.
SELECT split_part(ProductName, ' ', 1) AS BaseProduct,
       CAST(ROUND(SUM(CASE WHEN ProductPrice IS NOT NULL AND ProductCost IS NOT NULL THEN ProductPrice - ProductCost END), 2) AS DECIMAL(18,2)) AS TotalProfit
FROM products GROUP BY 1
ORDER BY TotalProfit DESC NULLS LAST, BaseProduct LIMIT 10
