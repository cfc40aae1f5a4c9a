import duckdb
import pytest

from kerbside.llm import plain_sql, queries
from tests.llm.support import get_sample_dir
from tests.support import sort_rows, rows


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "benchmark_contamination", "repeated_passages"]
)
def test_report_matches_reference_sql(spark, name):
    data_dir = get_sample_dir("sf0.001")
    conn = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = conn.sql(getattr(plain_sql, name.upper()))
    actual = getattr(queries, name)(spark, data_dir)
    assert actual.columns == expected.columns
    assert rows(actual) == sort_rows(expected.fetchall())
