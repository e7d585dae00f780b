-- Kaplan-Meier estimate of the days until new customers buy again, by quarter of their first purchase.
WITH typed AS (
    SELECT DISTINCT CustomerKey, CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS day
    FROM order_lines WHERE CustomerKey IS NOT NULL
),
firsts AS (SELECT CustomerKey, min(day) AS first FROM typed WHERE day IS NOT NULL GROUP BY CustomerKey),
waits AS (
    SELECT year(first) AS cohort_year, quarter(first) AS cohort_quarter, min(day) AS again,
           date_diff('day', first, COALESCE(min(day), (SELECT max(day) FROM typed))) AS days
    FROM firsts LEFT JOIN typed ON typed.CustomerKey = firsts.CustomerKey AND day > first
    GROUP BY firsts.CustomerKey, first
),
events AS (
    SELECT a.cohort_year, a.cohort_quarter, a.days, COUNT(*) FILTER (b.days >= a.days) AS at_risk,
           COUNT(*) FILTER (b.days = a.days AND b.again IS NOT NULL) AS returned
    FROM (SELECT DISTINCT cohort_year, cohort_quarter, days FROM waits WHERE again IS NOT NULL) a
    JOIN waits b ON a.cohort_year = b.cohort_year AND a.cohort_quarter = b.cohort_quarter
    GROUP BY ALL
)
SELECT CAST(cohort_year AS INT) AS cohort_year, CAST(cohort_quarter AS INT) AS cohort_quarter, CAST(days AS INT) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY cohort_year, cohort_quarter ORDER BY days) AS still_away
FROM events
