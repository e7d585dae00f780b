-- Calendar with weekday and month numbers and names.
WITH cal AS (
    SELECT CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Date), '%m/%d/%Y') AS DATE) END AS Date FROM calendar_days
)
SELECT Date, CAST(dayofweek(Date) + 1 AS INTEGER) AS DayOfWeekNumber, dayname(Date) AS DayOfWeekName,
       CAST(month(Date) AS INTEGER) AS Month, monthname(Date) AS MonthName, CAST(year(Date) AS INTEGER) AS Year FROM cal
