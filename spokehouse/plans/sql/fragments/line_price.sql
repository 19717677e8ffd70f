try_cast(OrderQty * (UnitPrice::decimal(24,4) - UnitPriceDiscount) AS decimal(18,4))
