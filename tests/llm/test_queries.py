"""Test the named queries against their reference SQL and through the CLI."""

import pyarrow.parquet as pq
import pytest

from tacticmap.llm import queries
from tacticmap.llm.__main__ import main
from tacticmap.sources.stored import table_path
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    queries.exact_top_k: queries.EXACT_TOP_K_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.url_filter: queries.URL_FILTER_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


def test_cli_writes_all_result_rows(spark, sample_dir, tmp_path):
    main(["url_filter", "--data", sample_dir, "--output", f"{tmp_path}/verdicts"])
    n_pages = len(pq.read_table(table_path(sample_dir, "pages")))
    assert len(pq.read_table(tmp_path / "verdicts")) == n_pages
