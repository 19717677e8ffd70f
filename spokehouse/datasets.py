"""Schemas and keys of the three source datasets."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class ColumnType(Enum):
    """The target data type of a raw string column."""

    BIGINT = "bigint"
    INT = "int"
    DECIMAL = "decimal"
    BOOLEAN = "boolean"
    DATE = "date"
    TEXT = "text"


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source table. `key` is its expected primary key, and `feed` names its change feed."""

    name: str
    key: str
    feed: str
    kinds: Mapping[str, ColumnType]

    @property
    def columns(self) -> list[str]:
        """The required columns, in schema order."""
        return list(self.kinds)

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_feed(self) -> str:
        return f"raw_{self.feed}"

    @property
    def store_table(self) -> str:
        return f"store_{self.name}"


PRODUCTS = Dataset(
    name="products",
    key="ProductID",
    feed="product_updates",
    kinds={
        "ProductID": ColumnType.BIGINT,
        "ProductDesc": ColumnType.TEXT,
        "ProductNumber": ColumnType.TEXT,
        "MakeFlag": ColumnType.BOOLEAN,
        "Color": ColumnType.TEXT,
        "SafetyStockLevel": ColumnType.INT,
        "ReorderPoint": ColumnType.INT,
        "StandardCost": ColumnType.DECIMAL,
        "ListPrice": ColumnType.DECIMAL,
        "Size": ColumnType.TEXT,
        "SizeUnitMeasureCode": ColumnType.TEXT,
        "Weight": ColumnType.DECIMAL,
        "WeightUnitMeasureCode": ColumnType.TEXT,
        "ProductCategoryName": ColumnType.TEXT,
        "ProductSubCategoryName": ColumnType.TEXT,
    },
)

HEADERS = Dataset(
    name="sales_order_header",
    key="SalesOrderID",
    feed="header_updates",
    kinds={
        "SalesOrderID": ColumnType.BIGINT,
        "OrderDate": ColumnType.DATE,
        "ShipDate": ColumnType.DATE,
        "OnlineOrderFlag": ColumnType.BOOLEAN,
        "AccountNumber": ColumnType.TEXT,
        "CustomerID": ColumnType.BIGINT,
        "SalesPersonID": ColumnType.BIGINT,
        "Freight": ColumnType.DECIMAL,
    },
)

LINES = Dataset(
    name="sales_order_detail",
    key="SalesOrderDetailID",
    feed="detail_updates",
    kinds={
        "SalesOrderID": ColumnType.BIGINT,
        "SalesOrderDetailID": ColumnType.BIGINT,
        "OrderQty": ColumnType.INT,
        "ProductID": ColumnType.BIGINT,
        "UnitPrice": ColumnType.DECIMAL,
        "UnitPriceDiscount": ColumnType.DECIMAL,
    },
)

DATASETS = (PRODUCTS, HEADERS, LINES)

# Name of the table that lists non-shipping days.
HOLIDAYS = "holidays"

# Parent datasets of an order line, by relationship. Each foreign key has its parent key's name.
LINE_PARENTS = {"order": HEADERS, "product": PRODUCTS}
