-- Typed customers with full name.
WITH cust AS (
    SELECT CustomerKey, Prefix, FirstName, LastName, CASE WHEN regexp_full_match(trim(BirthDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(BirthDate), '%m/%d/%Y') AS DATE) END AS BirthDate, MaritalStatus,
           Gender, EmailAddress, AnnualIncome, TotalChildren, EducationLevel, Occupation, HomeOwner,
           concat_ws(' ', Prefix, FirstName, LastName) AS fullname
    FROM customers
)
SELECT * FROM cust
