-- The catalogue unchanged.
SELECT * FROM products
