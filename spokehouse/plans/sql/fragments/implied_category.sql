CASE
    WHEN ProductSubCategoryName IN ('Gloves', 'Shorts', 'Socks', 'Tights', 'Vests')
        THEN 'Clothing'
    WHEN ProductSubCategoryName IN ('Locks', 'Lights', 'Headsets', 'Helmets', 'Pedals', 'Pumps')
        THEN 'Accessories'
    WHEN ProductSubCategoryName IN ('Wheels', 'Saddles') OR ProductSubCategoryName LIKE '%Frames%'
        THEN 'Components'
END
