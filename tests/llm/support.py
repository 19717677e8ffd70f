"""Test helpers for generating synthetic text, building DataFrames and collecting results."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(
    seed, num_words: int, syllables="ka lo mi ré tu ñe so 語 vi an"
) -> str:
    """Generate words from random syllables, so long sequences are unlikely to repeat by chance."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_docs_df(spark, rows, *extra_columns: str):
    """Create a DataFrame from (doc_id, text) rows, with each extra column set to 'mine'."""
    schema = ", ".join([DOCS_SCHEMA, *[f"`{name}` string" for name in extra_columns]])
    return create_df(
        spark, [(*row, *["mine"] * len(extra_columns)) for row in rows], schema
    )


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def pairs(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


def find_true_ranges(flags) -> list[tuple[int, int]]:
    """Return the half-open (start, end) range of each run of true flags."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def read_export_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def min_component_ids(ids: list, adjacency) -> list:
    """Return the minimum non-null ID in each node's connected component of an adjacency matrix."""
    result, visited = [None] * len(ids), set()
    for start in range(len(ids)):
        component = [] if start in visited else [start]
        visited.add(start)
        for node in component:
            new_neighbors = set(adjacency[node].nonzero()[0].tolist()) - visited
            visited |= new_neighbors
            component += new_neighbors
        min_id = min((ids[i] for i in component if ids[i] is not None), default=None)
        for node in component:
            result[node] = min_id
    return result
