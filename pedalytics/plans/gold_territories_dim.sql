-- Territories unchanged.
SELECT SalesTerritoryKey, Region, Country, Continent FROM territories
