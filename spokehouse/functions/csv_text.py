"""Column expressions for parsing CSV text whose schema is not known in advance.

`from_csv` requires one schema for all rows, but here each file has its own header. The dialect
matches the defaults of Spark's CSV reader: comma-delimited, optional double quotes with `\\"` as an
escaped quote, no multiline fields and no trimming.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from spokehouse.functions.parsing import ASCII_WHITE_SPACE

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FIRST_LINE = rf"\A{_BYTE_ORDER_MARK}?+(?:[ \t\x0B\f]*+[\r\n])*+([^\r\n]*+)"
_FIELD_AND_COMMA = r'("(?:[^"\\]++|\\"?+)*+"|[^,]*+),'


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than ASCII whitespace."""
    return ltrim(line, lit(ASCII_WHITE_SPACE)) != ""


def header_line(content: Column | str) -> Column:
    """Return a file's first non-blank line, or null, without parsing the data rows."""
    line = regexp_extract(content, _FIRST_LINE, 1)
    return _let(line, lambda text: when(has_content(text), text))


def text_through_header(content: Column | str) -> Column:
    """Return a file's text up to the end of its header line, excluding the line break."""
    return regexp_extract(content, _FIRST_LINE, 0)


def split_lines(content: Column | str) -> Column:
    """Split a file into non-blank lines: the header followed by the data rows."""
    without_bom = regexp_replace(content, rf"\A{_BYTE_ORDER_MARK}", "")
    return F.filter(
        split(replace(without_bom, lit("\r"), lit("\n")), "\n"), has_content
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Empty fields are empty strings."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def column_names(header: Column) -> Column:
    """Parse a header line into column names. A null header gives an empty array.

    Empty and duplicate names (compared case-insensitively) are suffixed with their position, so
    they no longer match a required column.
    """

    def make_unique(names: Column) -> Column:
        def rename(name: Column, position: Column) -> Column:
            occurrences = size(
                F.filter(names, lambda other: lower(other) == lower(name))
            )
            suffixed_name = concat(name, lit("_c"), position.cast("string"))
            return when((name == "") | (occurrences > 1), suffixed_name).otherwise(name)

        return transform(names, rename)

    return coalesce(_let(_let(header, split_fields), make_unique), array())


def missing_columns(names: Column | str, required: Sequence[str]) -> Column:
    """Return the required columns missing from `names`, preserving the order of `required`."""
    return array_except(split(lit(",".join(required)), ","), names)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('\\"'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per element that uses it."""
    return transform(array(value), func)[0]
