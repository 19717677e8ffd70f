len(list_filter(range(OrderDate, ShipDate, INTERVAL 1 DAY), lambda d: isodow(d) <= 5))::int
