-- Products flattened through subcategory and category.
WITH hier AS (
    SELECT p.ProductKey, p.ProductName, p.ProductPrice, p.ProductCost, p.ProductSubcategoryKey,
           sc.SubcategoryName, c.ProductCategoryKey, c.CategoryName
    FROM products p
    JOIN product_subcategories sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
    JOIN product_categories c ON c.ProductCategoryKey = sc.ProductCategoryKey
)
SELECT ProductKey AS productkey, ProductName AS productname, split_part(ProductName, ' ', 1) AS baseproductname,
       CategoryName AS categoryname, SubcategoryName AS subcategoryname FROM hier
