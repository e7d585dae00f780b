-- Territories unchanged.
SELECT * FROM territories
