WITH {{layers}}, {{feeds}}
SELECT *, count(*) AS row_change
FROM (FROM merged_orders EXCEPT ALL FROM published_orders)
GROUP BY ALL
UNION ALL
SELECT *, -count(*)
FROM (FROM published_orders EXCEPT ALL FROM merged_orders)
GROUP BY ALL
