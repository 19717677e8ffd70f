WITH {{layers}},
sorted AS (
    SELECT ProductCategoryName, OnlineOrderFlag, count(*) AS n,
        list(LeadTimeInBusinessDays ORDER BY LeadTimeInBusinessDays) AS days
    FROM sales
    WHERE LeadTimeInBusinessDays IS NOT NULL
    GROUP BY ProductCategoryName, OnlineOrderFlag
)
SELECT ProductCategoryName, OnlineOrderFlag, n AS line_count,
    days[(50 * n + 99) // 100] AS p50, days[(90 * n + 99) // 100] AS p90,
    days[(99 * n + 99) // 100] AS p99, days[n] AS max_days,
    len([d FOR d IN days IF d <= 5]) / n AS within_5_days
FROM sorted
