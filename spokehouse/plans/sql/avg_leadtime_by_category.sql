WITH {{layers}}
SELECT ProductCategoryName, avg(LeadTimeInBusinessDays) AS AvgLeadTimeInBusinessDays
FROM sales
GROUP BY ProductCategoryName
ORDER BY ProductCategoryName NULLS FIRST
