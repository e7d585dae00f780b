-- E-mail addresses held by two or more customer keys.
WITH e AS (
    SELECT lower(trim(EmailAddress)) AS email, CustomerKey FROM customers
    WHERE EmailAddress IS NOT NULL AND lower(trim(EmailAddress)) <> ''
)
SELECT email, CAST(COUNT(DISTINCT CustomerKey) AS BIGINT) AS customers, list_sort(list_distinct(list(CustomerKey))) AS customer_keys
FROM e GROUP BY 1 HAVING COUNT(DISTINCT CustomerKey) >= 2
