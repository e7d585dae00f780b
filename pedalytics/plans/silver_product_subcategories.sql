-- Subcategories unchanged.
SELECT * FROM product_subcategories
