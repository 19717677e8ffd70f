WITH {{layers}},
timed AS (
    SELECT SalesOrderID, OrderDate, ShipDate, {{lead_time}} AS LeadTimeInBusinessDays,
        if(OrderDate IS NULL OR ShipDate IS NULL, NULL, (
            SELECT count(DISTINCT holiday_date)
            FROM holidays
            WHERE isodow(holiday_date) <= 5 AND holiday_date >= OrderDate AND holiday_date < ShipDate
        ))::int AS holidays_skipped
    FROM headers
)
SELECT *, LeadTimeInBusinessDays - holidays_skipped AS working_days FROM timed
