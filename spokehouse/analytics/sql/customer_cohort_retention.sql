WITH {{layers}},
dated AS (
    SELECT CustomerID, OrderDate,
        date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerID))::date AS cohort_month
    FROM headers
    WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT CustomerID) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, OrderDate)::int AS months_since,
    count(DISTINCT CustomerID) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
