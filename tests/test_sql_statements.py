"""Each query with a SQL statement equals DuckDB's answer on the
small tables and on the odd tables (nulls, repeated rows and keys)."""

import duckdb
import pytest

from tests.frames import assert_same_rows
from venuetally.operators.sql_statements import BY_QUERY
from venuetally.plans import jobs

TABLES = ["places", "categories", "venues", "responses", "snapshots", "ledger", "count_history"]
ORDERED = {"ordered_metrics", "venue_scale_comparison", "quality_share_analysis"}


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    table = con.execute(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql_statement(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, folder).toPandas()
    expected = _duckdb(folder, BY_QUERY[name])
    assert_same_rows(got, expected, ordered=name in ORDERED, label=f"{name}@{scale}")
