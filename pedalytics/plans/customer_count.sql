-- Number of customers.
SELECT CAST(COUNT(*) AS BIGINT) AS TotalCustomers FROM customers
