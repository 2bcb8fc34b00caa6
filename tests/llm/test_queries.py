"""Check that corpus queries with a SQL equivalent return the same rows as that SQL in DuckDB."""

import duckdb
import pytest

from cohortlens.llm import queries, queries_sql


@pytest.mark.parametrize("name", ["nearest_embeddings", "repeated_passage_cuts"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.execute(getattr(queries_sql, name.upper())).fetchall()
    assert expected
    assert sorted(getattr(queries, name)(spark, medium_dir).collect()) == sorted(
        expected
    )
