"""Test column expressions on edge cases and against Python reference implementations."""

import math
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from spokehouse.datasets import ColumnType
from spokehouse.functions.csv_text import (
    column_names,
    header_line,
    split_fields,
    split_lines,
)
from spokehouse.functions.dates import lead_time
from spokehouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE, extended_price, prorate
from spokehouse.functions.parsing import parse
from spokehouse.functions.products import infer_category
from tests.support import create_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

# Synthetic input strings, many deliberately malformed, mapped to their expected parsed values.
PARSE_CASES = {
    ColumnType.BIGINT: {
        "007": 7,
        "+7": 7,
        "\t-7\n": -7,
        "\x0b7\x0c": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "7.0", "1e2", "7 7", "+", "", " ", "#7", None]
        ),
        **dict.fromkeys(["\x017", "7\x01", "7\x7f", "\xa07", "٧", "1٧1"]),
    },
    ColumnType.INT: {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        " 2 ": 2,
        "2 pcs": None,
    },
    ColumnType.DECIMAL: {
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        " 1E+02\t": Decimal(100),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        **dict.fromkeys(
            ["0e400", "1e-400", "1e-99999999", "-1e-99999999999"], Decimal(0)
        ),
        **dict.fromkeys(
            ["99999999999999.99995", "1e14", "1e2147483647", "$5", "5,00", "5%"]
        ),
        **dict.fromkeys(["NaN", "Infinity", ".", "1d", "1٧1", "\x015", "", None]),
    },
    ColumnType.BOOLEAN: {
        **dict.fromkeys(["true", "T", " yes\t", "Y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "No", "n\n", "0"], False),
        **dict.fromkeys(["on", "01", "\x01t", " ", None]),
    },
    ColumnType.DATE: {
        "2024-02-29": date(2024, 2, 29),
        "  2021-05 ": date(2021, 5, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2023-02-29", "2023-13", "2023-5-7", "2023", "2023/05/07", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["\t2023-05-07", "2023-05-07\n", "2023-05-07 10:00:00", "", None]
        ),
    },
    ColumnType.TEXT: {
        "x ": "x ",
        "\t": "\t",
        "\xa0": "\xa0",
        "": None,
        "   ": None,
        None: None,
    },
}


def evaluate(spark, expression, rows, schema_ddl):
    """Evaluate the expression for each row using Spark codegen, as it would run on real tables."""
    indexed_df = create_df(
        spark, [(n, *row) for n, row in enumerate(rows)], f"n int, {schema_ddl}"
    )
    return [
        value
        for _, value in sorted(
            indexed_df.repartition(1).select("n", expression).collect()
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_casts_strings_regardless_of_ansi_mode(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = list(PARSE_CASES[kind])
    values = evaluate(spark, parse("text", kind), zip(texts), "text string")
    assert dict(zip(texts, values)) == PARSE_CASES[kind]


@few_examples
@given(
    st.lists(
        st.text("0123456789059.+-eE \t\x01٧", max_size=7), min_size=300, max_size=300
    )
)
def test_numeric_parsing_matches_python(spark, texts):
    def parse_in_python(text):
        stripped = text.strip(" \t")
        int_value = int(stripped) if re.fullmatch("[+-]?[0-9]+", stripped) else None
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        in_range = is_number and abs(Decimal(stripped)) < 10**14
        return int_value, (
            Decimal(stripped).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if in_range
            else None
        )

    parsed_col = struct(
        parse("text", ColumnType.BIGINT), parse("text", ColumnType.DECIMAL)
    )
    assert evaluate(spark, parsed_col, zip(texts), "text string") == [
        parse_in_python(text) for text in texts
    ]


def test_lead_time_includes_order_date_and_excludes_ship_date(spark):
    friday = date(2024, 1, 5)
    saturday = date(2024, 1, 6)
    monday = date(2024, 1, 8)
    cases = {
        (friday, monday): 1,
        (saturday, monday): 0,
        (monday, monday): 0,
        (monday, friday): 0,
        (None, monday): None,
        (friday, None): None,
    }
    actual = evaluate(spark, lead_time(), cases, "OrderDate date, ShipDate date")
    assert actual == list(cases.values())


@few_examples
@given(st.dates(max_value=date(9999, 1, 1)), st.dates(max_value=date(9999, 1, 1)))
def test_lead_time_matches_business_day_count(spark, first_date, second_date):
    starts = (first_date, second_date, date(1969, 12, 28))
    days = [start + timedelta(days=n) for start in starts for n in range(8)]
    pairs = [(start, end) for start in days for end in days]
    actual = evaluate(spark, lead_time(), pairs, "OrderDate date, ShipDate date")
    assert actual == [max(np.busday_count(start, end), 0) for start, end in pairs]


def test_extended_price_applies_unit_discount_and_is_null_on_overflow(spark):
    cases = {
        (3, Decimal(10), Decimal("0.5")): Decimal("28.5"),
        (-2, Decimal(1), Decimal(3)): Decimal(4),
        (3, Decimal(10), None): None,
        (2, Decimal(10**14 - 1), Decimal(0)): None,
    }
    schema_ddl = (
        f"OrderQty int, UnitPrice {AMOUNT_TYPE}, UnitPriceDiscount {AMOUNT_TYPE}"
    )
    assert evaluate(spark, extended_price(), cases, schema_ddl) == list(cases.values())


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(1 - 10**18, 10**18 - 1),
            st.integers(0, 10**28 - 1),
            st.integers(1, 10**28 - 1),
        ),
        min_size=50,
        max_size=50,
    )
)
def test_prorate_is_exact_over_full_amount_range(spark, generated_cases):
    edge_cases = [(10**18 - 1, 10**28 - 1, 10**28 - 1), (-100_000, 1, 3), (7, 0, 1)]
    edge_cases += [(3 * 10**9 + n, 3 * 10**9 - 1, 3 * 10**9) for n in (-2, 0, 10**8)]
    cases = [
        (amount, min(a, b), max(a, b)) for amount, a, b in generated_cases + edge_cases
    ]
    rows = [[Decimal(f"{unscaled}E-4") for unscaled in case] for case in cases]
    actual = evaluate(
        spark,
        prorate("a", "p", "w"),
        rows,
        f"a {AMOUNT_TYPE}, p {TOTAL_TYPE}, w {TOTAL_TYPE}",
    )
    expected = [
        math.trunc(Fraction(amount * weight, total)) for amount, weight, total in cases
    ]
    assert [value * 10_000 for value in actual] == expected


def test_infer_category_matches_exact_names_and_frames_substring(spark):
    cases = {
        "Gloves": "Clothing",
        "Pumps": "Accessories",
        **dict.fromkeys(["Saddles", "Road Frames", "Framesets"], "Components"),
        **dict.fromkeys(["Gloves ", "city frames", "Chains", None]),
    }
    actual = evaluate(
        spark, infer_category(), zip(cases), "ProductSubCategoryName string"
    )
    assert actual == list(cases.values())


def test_split_lines_handles_cr_lf_and_crlf_and_skips_blank_lines(spark):
    content = "\N{ZERO WIDTH NO-BREAK SPACE} \t\r\na\rb \n\n\xa0\r\n"
    actual = evaluate(spark, split_lines("c"), [(content,), ("",)], "c string")
    assert actual == [["a", "b ", "\xa0"], []]


def test_header_line_returns_first_non_blank_line(spark):
    cases = {
        "\N{ZERO WIDTH NO-BREAK SPACE} \t\x0b\x0c\r\n a,b\rc": " a,b",
        " \n" * 100_000 + "\xa0\N{LINE SEPARATOR}x": "\xa0\N{LINE SEPARATOR}x",
        **dict.fromkeys(["", "\n ", "\N{ZERO WIDTH NO-BREAK SPACE}"]),
    }
    assert evaluate(spark, header_line("c"), zip(cases), "c string") == list(
        cases.values()
    )


def test_split_fields_preserves_whitespace_quoted_commas_and_escaped_quotes(spark):
    long_text = 'say ", ' * 20_000
    cases = {
        " a ,,b,": [" a ", "", "b", ""],
        '"a,b","","28\\"",c\\d': ["a,b", "", '28"', "c\\d"],
        '1,"' + long_text.replace('"', '\\"') + '"': ["1", long_text],
    }
    actual = evaluate(spark, split_fields(col("line")), zip(cases), "line string")
    assert actual == list(cases.values())


def test_empty_and_duplicate_column_names_get_index_suffix(spark):
    actual = evaluate(
        spark, column_names(col("h")), [("Id,,ID, Id",), (None,)], "h string"
    )
    assert actual == [["Id_c0", "_c1", "ID_c2", " Id"], []]
