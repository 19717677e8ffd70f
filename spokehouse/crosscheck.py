"""Reference implementations in plain DuckDB SQL, used to verify job output in tests.

Each job's query is `sql/<job>.sql` in the job's package, and expects the exported tables to be
registered as views with the same names. The queries follow the definition directly, without the
jobs' optimizations. `{{name}}` expands to `plans/sql/fragments/<name>.sql`, and
`{{typed <dataset>}}` expands to a select list of the dataset's typed columns.
"""

import re
from pathlib import Path

from spokehouse.datasets import DATASETS, ColumnType

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{([\w ]+)\}\}")

# DuckDB templates that parse a string column as each type. @ is the column placeholder.
_TRIM_SQL = r"regexp_replace(@, '^[\s\v]+|[\s\v]+$', '', 'g')"
_PARSE_SQL_BY_KIND = {
    ColumnType.BIGINT: rf"if(regexp_full_match({_TRIM_SQL}, '[+-]?\d+'), try_cast({_TRIM_SQL} AS bigint), NULL)",
    ColumnType.INT: rf"if(regexp_full_match({_TRIM_SQL}, '[+-]?\d+'), try_cast({_TRIM_SQL} AS int), NULL)",
    ColumnType.DECIMAL: (
        rf"if(regexp_full_match({_TRIM_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),"
        rf" try_cast({_TRIM_SQL} AS decimal(18,4)), NULL)"
    ),
    ColumnType.BOOLEAN: (
        f"CASE WHEN lower({_TRIM_SQL}) IN ('true', 't', 'yes', 'y', '1') THEN true"
        f" WHEN lower({_TRIM_SQL}) IN ('false', 'f', 'no', 'n', '0') THEN false END"
    ),
    ColumnType.DATE: (
        r"try_cast(CASE WHEN regexp_full_match(@, ' *\d{4}-\d\d-\d\d *') THEN trim(@, ' ')"
        r" WHEN regexp_full_match(@, ' *\d{4}-\d\d *') THEN trim(@, ' ') || '-01' END AS date)"
    ),
    ColumnType.TEXT: "if(trim(@, ' ') = '', NULL, @)",
}


def load_statements() -> dict[str, str]:
    """Return all reference queries with placeholders expanded, keyed by job name."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: expand_placeholders(path.read_text(encoding="utf-8"))
        for path in paths
    }


def expand_placeholders(sql: str) -> str:
    """Recursively expand the placeholders in a SQL statement."""
    return _PLACEHOLDER.sub(lambda placeholder: _load_fragment(placeholder[1]), sql)


def _load_fragment(name: str) -> str:
    for dataset in DATASETS:
        if name == f"typed {dataset.name}":
            return ", ".join(
                f"{_PARSE_SQL_BY_KIND[column_type].replace('@', column)} AS {column}"
                for column, column_type in dataset.kinds.items()
            )
    path = _PACKAGE_DIR / "plans" / "sql" / "fragments" / f"{name}.sql"
    return expand_placeholders(path.read_text(encoding="utf-8"))
