"""Parse raw string columns into typed values.

Unparseable values become null regardless of the session's ANSI setting. Spark's casts alone are
too lenient (they accept control characters, non-Latin digits and dates with a time component), so
each cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokehouse.datasets import ColumnType
from spokehouse.functions.money import AMOUNT_TYPE

# Accepted number and date formats. In these patterns \s and \d match ASCII only.
_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
_MANTISSA_PATTERN = r"\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?\s*+"
_DATE_PATTERN = r" *+(?!0000)\d{4}-\d{2}(?:-\d{2})? *+"

# Values that equal or round to zero, whose exponent could make the cast fail or take minutes.
_ZERO_OR_UNDERFLOW_PATTERN = rf"(?:\s*+[+-]?(?:0++\.?+0*+|\.0++)[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}})\s*+"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def parse(column: str, column_type: ColumnType) -> Column:
    """Parse a string column as `column_type`, returning null for blank or unparseable values.

    Decimals are rounded half away from zero. `yyyy-MM` is parsed as the first of the month.
    Non-blank text is returned unchanged, including any padding.
    """
    column_sql = f"`{column}`"
    match column_type:
        case ColumnType.BIGINT | ColumnType.INT:
            return expr(_parse_integer_sql(column_sql, column_type.value))
        case ColumnType.DECIMAL:
            return expr(_parse_decimal_sql(column_sql))
        case ColumnType.BOOLEAN:
            return expr(_parse_boolean_sql(column_sql))
        case ColumnType.DATE:
            return expr(
                f"if({_matches(column_sql, _DATE_PATTERN)}, try_cast({column_sql} AS date), NULL)"
            )
        case ColumnType.TEXT:
            return expr(f"if(trim({column_sql}) = '', NULL, {column_sql})")


def is_blank(column: str) -> Column:
    """Return whether the value is empty or only spaces, or null if the value is null."""
    return expr(f"trim(`{column}`) = ''")


def is_unparseable(column: str, column_type: ColumnType) -> Column:
    """Return whether the value is non-null and non-blank but fails to parse as `column_type`."""
    return (
        parse(column, column_type).isNull() & parse(column, ColumnType.TEXT).isNotNull()
    )


def _matches(column_sql: str, pattern: str) -> str:
    return rf"{column_sql} RLIKE r'\A{pattern}\z'"


def _has_digits_at_both_ends(column_sql: str) -> str:
    """Build a byte-level check that lets most numbers skip the regex, halving the parsing cost."""
    last_byte = f"substr(cast({column_sql} AS binary), -1)"
    return f"{column_sql} >= '0' AND {column_sql} < ':' AND {last_byte} >= X'30' AND {last_byte} <= X'39'"


def _parse_integer_sql(column_sql: str, sql_type: str) -> str:
    is_castable = f"{_has_digits_at_both_ends(column_sql)} OR {_matches(column_sql, _INTEGER_PATTERN)}"
    return f"if({is_castable}, try_cast({column_sql} AS {sql_type}), NULL)"


def _parse_decimal_sql(column_sql: str) -> str:
    use_fast_path = (
        f"{_has_digits_at_both_ends(column_sql)} AND length({column_sql}) = octet_length({column_sql})"
        f" AND NOT contains({column_sql}, 'e') AND NOT contains({column_sql}, 'E')"
    )
    return f"""try_cast(
        CASE WHEN {use_fast_path} THEN {column_sql}
             WHEN {_matches(column_sql, _ZERO_OR_UNDERFLOW_PATTERN)} THEN '0'
             WHEN {_matches(column_sql, _DECIMAL_PATTERN)} THEN {column_sql}
        END AS {AMOUNT_TYPE})"""


def _parse_boolean_sql(column_sql: str) -> str:
    entries = [
        f"'{value}', {value in TRUE_VALUES}" for value in TRUE_VALUES + FALSE_VALUES
    ]
    return f"try_element_at(map({', '.join(entries)}), lower(btrim({column_sql}, '{ASCII_WHITE_SPACE}')))"
