-- Categories unchanged.
SELECT * FROM product_categories
