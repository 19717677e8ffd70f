"""Builders for test exports. All values, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.datasets import DATASETS, HEADERS, LINES, PRODUCTS, Dataset


def _string_fields(names) -> list:
    return [(name, pa.string()) for name in names]


_TIMESTAMP_TYPE = pa.timestamp("us")
_CHANGE_FIELDS = [
    ("update_id", pa.int64()),
    ("changed_at", _TIMESTAMP_TYPE),
    ("received_at", _TIMESTAMP_TYPE),
]
_FILE_FIELDS = [("file_id", pa.int64()), *_string_fields(["dataset", "file_name"])]

SCHEMAS = {
    **{dataset.name: _string_fields(dataset.columns) for dataset in DATASETS},
    PRODUCTS.feed: _CHANGE_FIELDS + _string_fields(PRODUCTS.columns),
    HEADERS.feed: _CHANGE_FIELDS + _string_fields(["change_type", *HEADERS.columns]),
    LINES.feed: _CHANGE_FIELDS + _string_fields(["change_type", *LINES.columns]),
    "extract_files": [*_FILE_FIELDS, ("content", pa.string())],
    "inbox_files": [
        *_FILE_FIELDS,
        ("received_at", _TIMESTAMP_TYPE),
        ("content", pa.string()),
    ],
    "holidays": [("holiday_date", pa.date32()), ("holiday_name", pa.string())],
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named export's schema. Missing columns default to null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every export to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def csv_text(columns, records, newline="\n", quote_all=False) -> str:
    def format_field(value):
        if quote_all or any(char in (value or "") for char in ',"'):
            return '"' + (value or "").replace('"', '\\"') + '"'
        return value or ""

    rows = [
        columns,
        *[[record.get(column) for column in columns] for record in records],
    ]
    return "".join(",".join(map(format_field, row)) + newline for row in rows)


def write_csv_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the three datasets into the folder, as one CSV file each."""
    folder.mkdir(exist_ok=True)
    for dataset in DATASETS:
        (folder / f"{dataset.name}.csv").write_text(
            csv_text(dataset.columns, tables[dataset.name])
        )
    return str(folder)


def make_valid_tables() -> dict[str, list[dict]]:
    """Build three tiny datasets that pass all key checks. Top colors: Red in 2023, N/A in 2024."""
    line_columns = LINES.columns
    return {
        PRODUCTS.name: [
            {"ProductID": "1", "Color": "Red", "ProductCategoryName": "Bikes"},
            {"ProductID": "01"},
            {"ProductID": "2", "ProductSubCategoryName": "Gloves"},
        ],
        HEADERS.name: [
            {"SalesOrderID": "10", "OrderDate": "2023-12-29", "ShipDate": "2024-01-02"},
            {"SalesOrderID": "11", "OrderDate": "2024-02", "ShipDate": "2024-02-08"},
        ],
        LINES.name: [
            dict(zip(line_columns, ["10", "100", "3", "1", "10", "0.5"])),
            dict(zip(line_columns, ["10", "101", "1", "2", "4", "0"])),
            dict(zip(line_columns, ["11", "102", "2", "2", "4", "0"])),
        ],
    }


def make_tables_with_orphan() -> dict[str, list[dict]]:
    """Build the valid tables plus one orphan order line with no matching header."""
    tables = make_valid_tables()
    tables[LINES.name].append(
        {"SalesOrderID": "99", "SalesOrderDetailID": "1", "ProductID": "1"}
    )
    return tables


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties, duplicates, hot keys and boundary values."""
    generator = _RandomDataGenerator(seed)
    tables = {
        PRODUCTS.name: generator.with_copies(
            [generator.record(PRODUCTS) for _ in range(70)]
        ),
        HEADERS.name: generator.with_copies(
            [generator.record(HEADERS) for _ in range(130)]
        ),
        LINES.name: generator.with_copies(
            [generator.record(LINES) for _ in range(1100)]
        ),
        "holidays": [{"holiday_date": generator.day()} for _ in range(25)],
    }
    tables |= {dataset.feed: generator.feed(dataset, 120) for dataset in DATASETS}
    tables["inbox_files"] = generator.inbox()
    tables["extract_files"] = generator.extract()
    return tables


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, *options):
        return self.random.choice(options)

    def mostly(self, typical_value, *edge_cases):
        return (
            typical_value
            if self.random.random() < 0.8
            else self.one_of(None, "", " ", *edge_cases)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        self.random.shuffle(rows)
        return rows

    def id(self, count: int, step: int = 1) -> str | None:
        number = step * (
            1 if self.random.random() < 0.15 else self.random.randint(-2, count)
        )
        return self.mostly(
            str(number), f" {number}\t", f"{number:+05d}", f"{number}.0", "n/a"
        )

    def amount(self) -> str | None:
        typical_value = self.one_of(
            "10", "10", "30", "30.0001", "3.3333", "7.25", "1E+02", ".00005"
        )
        return self.mostly(
            typical_value, "0", "-4.5", "$5", "5,00", "NaN", "99999999999999", "1e14"
        )

    def day(self) -> date:
        start = self.one_of(date(2023, 12, 10), date(2024, 12, 10), date(2025, 9, 10))
        return start + timedelta(days=self.random.randint(0, 45))

    def date_text(self, day: date) -> str | None:
        edge_cases = (
            f" {day} ",
            f"\t{day}",
            f"{day:%Y-%m}",
            "2023-02-30",
            "1969-12-27",
            "2031-01-01",
        )
        return self.mostly(str(day), *edge_cases)

    def flag(self) -> str | None:
        return self.mostly(self.one_of("True", "False"), " y", "NO", "on")

    def record(self, dataset: Dataset) -> dict:
        values = {PRODUCTS: self._product, HEADERS: self._header, LINES: self._line}[
            dataset
        ]()
        return dict(zip(dataset.columns, values, strict=True))

    def _product(self) -> list:
        return [
            self.id(24, step=700_001),
            self.mostly(
                self.one_of('Road bike, 28"', "back\\\\slash, glove", "Crème 🚲"), "\t"
            ),
            self.mostly(
                self.one_of("A-1", "a-1", "\N{BICYCLE}", "\N{FULLWIDTH TILDE}")
            ),
            self.flag(),
            self.mostly(self.one_of("Red", "Blue", "red", "Red "), "N/A", "\t"),
            self.mostly("4", "2 pcs", "3000000000"),
            self.mostly(self.one_of("3", "60"), "2.0"),
            self.amount(),
            self.mostly(self.one_of("10", "12"), "bad"),
            self.mostly("M"),
            self.mostly("CM"),
            self.amount(),
            self.mostly("G"),
            self.one_of("Bikes", "bikes", "Clothing", " ", None, None),
            self.mostly(
                self.one_of("Gloves", "Gloves ", "Pumps", "Framesets", "city frames")
            ),
        ]

    def _header(self) -> list:
        order_date = self.day()
        return [
            self.id(110, step=40_000),
            self.date_text(order_date),
            self.date_text(order_date + timedelta(days=self.random.randint(-2, 12))),
            self.flag(),
            self.mostly(f"AC-{self.random.randint(1, 150)}", "ac-1", "AC-1 "),
            self.id(45),
            self.one_of(None, self.id(5)),
            self.amount(),
        ]

    def _line(self) -> list:
        return [
            self.id(120, step=40_000),
            self.id(3000, step=1_000),
            self.mostly(self.one_of("1", "1", "2", "5"), "-3", "0", "2.0"),
            self.one_of(self.id(3, step=700_001), self.id(27, step=700_001)),
            self.amount(),
            self.mostly("0", "0.5", "40", "-1", "5%"),
        ]

    def moment(self, dataset: Dataset) -> datetime:
        if dataset is PRODUCTS:
            midnight = datetime.combine(self.day(), datetime.min.time())
            return midnight + timedelta(microseconds=self.one_of(0, 0, 1, -1))
        start = self.one_of(datetime(2026, 1, 31, 22), datetime(2026, 3, 8, 0))
        minutes = 30 * self.random.randint(0, 8)
        seconds = self.one_of(0, 0, 1)
        return start + timedelta(minutes=minutes, seconds=seconds)

    def feed(self, dataset: Dataset, count: int) -> list[dict]:
        changes = []
        for update_id in range(count):
            changed_at = self.moment(dataset)
            delay = timedelta(hours=self.one_of(0, 0, 1, 24, 25, 24 * 50))
            change = {"update_id": update_id, "changed_at": changed_at}
            change["received_at"] = changed_at + delay
            change["change_type"] = self.one_of("upsert", "upsert", "DELETE", "delete")
            changes.append(change | self.record(dataset))
        return self.with_copies(changes)

    def file(self, dataset: Dataset, records: list[dict], columns: list[str]) -> dict:
        self.random.shuffle(columns)
        newline = self.one_of("\n", "\r\n", "\r")
        text = csv_text(columns, records, newline, quote_all=self.random.random() < 0.3)
        prefix = self.one_of("", "", "\N{ZERO WIDTH NO-BREAK SPACE}", f" \t{newline}")
        name = f"drop_{self.random.randint(1, 3)}.csv"
        return {"dataset": dataset.name, "file_name": name, "content": prefix + text}

    def inbox(self) -> list[dict]:
        files = [
            {"dataset": "returns", "file_name": "other.csv", "content": "a,b\n1,2\n"}
        ]
        for dataset in DATASETS:
            first, *rest = dataset.columns
            for variant in (
                [first],
                [first, "Note", "note", ""],
                [],
                [first, first.upper()],
            ):
                records = [self.record(dataset) for _ in range(self.one_of(0, 3, 5))]
                files.append(self.file(dataset, records, variant + rest))
            header = ",".join(dataset.columns)
            ragged_csv = f"{header}\n1,2\n\n{header}\n{',' * 20}x\n{'7,' * 30}"
            for content in ("", " \n", f" {header}", ragged_csv):
                files.append(
                    {"dataset": dataset.name, "file_name": "x.csv", "content": content}
                )
        files += self.random.choices(files, k=12)
        return [
            file | {"file_id": file_id, "received_at": self.moment(LINES)}
            for file_id, file in enumerate(files)
        ]

    def extract(self) -> list[dict]:
        """Generate extract files with dirty values and varying column layouts, but valid keys."""
        keys_by_dataset = {
            PRODUCTS: [{"ProductID": str(n % 8)} for n in range(12)],
            HEADERS: [{"SalesOrderID": str(n)} for n in range(20)],
            LINES: [
                {
                    "SalesOrderDetailID": str(n),
                    "SalesOrderID": str(n % 19),
                    "ProductID": str(n % 7),
                }
                for n in range(60)
            ],
        }
        files = [{"dataset": "returns", "file_name": "other.csv", "content": ""}]
        for dataset, keys in keys_by_dataset.items():
            records = [self.record(dataset) | key for key in keys]
            files.append(self.file(dataset, records[:5], dataset.columns))
            files.append(
                self.file(dataset, records[5:], [*dataset.columns, "Export batch"])
            )
        return [file | {"file_id": file_id} for file_id, file in enumerate(files)]
