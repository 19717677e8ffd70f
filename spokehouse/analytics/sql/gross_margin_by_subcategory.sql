WITH {{layers}}
SELECT OrderYear, ProductSubCategoryName,
    count(*) FILTER (costed) AS costed_lines,
    count(*) FILTER (NOT costed) AS skipped_lines,
    coalesce(sum(TotalLineExtendedPrice) FILTER (costed), 0)::decimal(28,4) AS Revenue,
    coalesce(sum(OrderQty * UnitPriceDiscount::decimal(24,4)) FILTER (costed), 0) AS discount,
    coalesce(sum(OrderQty * StandardCost::decimal(24,4)) FILTER (costed), 0) AS cost,
    Revenue - cost AS margin,
    if(Revenue > 0, margin / Revenue, NULL) AS margin_rate
FROM (SELECT *, TotalLineExtendedPrice IS NOT NULL AND StandardCost IS NOT NULL AS costed FROM sales)
GROUP BY OrderYear, ProductSubCategoryName
