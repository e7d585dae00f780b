-- Price-to-cost multiplier per product in the hierarchy.
WITH hier AS (
    SELECT p.ProductKey, p.ProductName, p.ProductPrice, p.ProductCost, p.ProductSubcategoryKey,
           sc.SubcategoryName, c.ProductCategoryKey, c.CategoryName
    FROM products p
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    JOIN product_categories c ON c.ProductCategoryKey = sc.ProductCategoryKey
)
SELECT ProductKey, ProductName, CategoryName, SubcategoryName,
       CASE WHEN CAST(ProductCost AS DOUBLE) <> 0 THEN CAST(ProductPrice AS DOUBLE) / CAST(ProductCost AS DOUBLE) END AS MarginMultiplier FROM hier
