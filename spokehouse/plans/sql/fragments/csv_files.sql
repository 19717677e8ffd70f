-- The CSV files in `files`, taken apart into headers, records and the cells of required columns.
required_columns (dataset, required) AS (
    VALUES
        ('products', [
            'ProductID', 'ProductDesc', 'ProductNumber', 'MakeFlag', 'Color', 'SafetyStockLevel',
            'ReorderPoint', 'StandardCost', 'ListPrice', 'Size', 'SizeUnitMeasureCode', 'Weight',
            'WeightUnitMeasureCode', 'ProductCategoryName', 'ProductSubCategoryName'
        ]),
        ('sales_order_header', [
            'SalesOrderID', 'OrderDate', 'ShipDate', 'OnlineOrderFlag', 'AccountNumber',
            'CustomerID', 'SalesPersonID', 'Freight'
        ]),
        ('sales_order_detail', [
            'SalesOrderID', 'SalesOrderDetailID', 'OrderQty', 'ProductID', 'UnitPrice',
            'UnitPriceDiscount'
        ])
),
parsed_files AS (
    SELECT *, [
        [
            if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '[\r\n]')
        IF regexp_matches(line, '[^\s\v]')
    ] AS parsed
    FROM files JOIN required_columns USING (dataset)
),
checked_files AS (
    SELECT *, [
        name FOR name IN required
        IF [other FOR other IN names IF lower(other) = lower(name)] <> [name]
    ] AS missing
    FROM (SELECT *, coalesce(parsed[1], []) AS names FROM parsed_files)
),
records AS (
    SELECT file_id, dataset,
        [nullif(fields[list_position(names, name)], '') FOR name IN required] AS cells
    FROM (
        SELECT file_id, dataset, names, required, unnest(parsed[2:]) AS fields
        FROM checked_files
        WHERE missing = []
    )
),
raw_products AS (
    SELECT file_id, cells[1] AS ProductID, cells[2] AS ProductDesc, cells[3] AS ProductNumber,
        cells[4] AS MakeFlag, cells[5] AS Color, cells[6] AS SafetyStockLevel,
        cells[7] AS ReorderPoint, cells[8] AS StandardCost, cells[9] AS ListPrice,
        cells[10] AS Size, cells[11] AS SizeUnitMeasureCode, cells[12] AS Weight,
        cells[13] AS WeightUnitMeasureCode, cells[14] AS ProductCategoryName,
        cells[15] AS ProductSubCategoryName
    FROM records
    WHERE dataset = 'products'
),
raw_sales_order_header AS (
    SELECT cells[1] AS SalesOrderID, cells[2] AS OrderDate, cells[3] AS ShipDate,
        cells[4] AS OnlineOrderFlag, cells[5] AS AccountNumber, cells[6] AS CustomerID,
        cells[7] AS SalesPersonID, cells[8] AS Freight
    FROM records
    WHERE dataset = 'sales_order_header'
),
raw_sales_order_detail AS (
    SELECT cells[1] AS SalesOrderID, cells[2] AS SalesOrderDetailID, cells[3] AS OrderQty,
        cells[4] AS ProductID, cells[5] AS UnitPrice, cells[6] AS UnitPriceDiscount
    FROM records
    WHERE dataset = 'sales_order_detail'
)
