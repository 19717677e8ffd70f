l.*, OrderDate, ShipDate, OnlineOrderFlag, AccountNumber, CustomerID, SalesPersonID,
Freight AS TotalOrderFreight,
{{lead_time}} AS LeadTimeInBusinessDays,
{{line_price}} AS TotalLineExtendedPrice
