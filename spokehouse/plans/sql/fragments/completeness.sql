list_count([
    ProductDesc, ProductNumber, MakeFlag::text, Color, SafetyStockLevel::text, ReorderPoint::text,
    StandardCost::text, ListPrice::text, Size, SizeUnitMeasureCode, Weight::text,
    WeightUnitMeasureCode, ProductCategoryName, ProductSubCategoryName
])::int
