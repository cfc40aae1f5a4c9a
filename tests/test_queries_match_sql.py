"""Check that every query with a SQL equivalent returns exactly the same rows as DuckDB."""

import duckdb
import pytest

from kerbside.queries import catalogue, sql
from kerbside.sources.archive import RAW_SCHEMAS, raw_path
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [name for name in catalogue() if name in sql.definitions()]


@pytest.mark.parametrize("archive", ["awkward", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, expected, name, archive):
    expected_table = expected[archive].table(name)
    assert (result.schema.names, result.schema.types) == (
        expected_table.schema.names,
        expected_table.schema.types,
    )
    assert expected_table.num_rows > 0
    assert_same_rows(
        zip(*result.to_pydict().values()), zip(*expected_table.to_pydict().values())
    )


def test_sql_statements_depend_only_on_raw_tables(archives):
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{raw_path(archives['awkward'], table)}'"
        )
    for name in QUERIES_WITH_SQL:
        assert connection.sql(sql.statement(name)).fetchall(), name
