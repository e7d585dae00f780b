-- Fiscal quarter and period text per calendar day.
WITH cal AS (
    SELECT CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END AS Date FROM calendar_days
)
SELECT Date, CAST(quarter(Date) AS INTEGER) AS FiscalQuarter,
       CASE WHEN Date IS NOT NULL THEN 'Q' || quarter(Date) || '-' || lpad(CAST(year(Date) AS VARCHAR), 4, '0') END AS FiscalPeriod FROM cal
