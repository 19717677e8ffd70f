"""Tests for the CLI, run in the shared test Spark session."""

from spokehouse.llm.__main__ import main
from spokehouse.session import RECOMMENDED_SETTINGS
from tests.llm.support import read_export_rows


def test_cli_writes_query_result_as_parquet(spark, configure, corpus, tmp_path):
    configure(RECOMMENDED_SETTINGS)
    main(["page_main_text", corpus, "--output", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(
        read_export_rows(corpus, "pages")
    )
