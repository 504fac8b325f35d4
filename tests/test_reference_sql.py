"""Each batch query equals its reference statement, as a multiset of rows,
on the sf0.01 tables and on the small tables with nulls and repeats."""

import pytest

from roastery.plans import batch, jobs, stream_jobs
from roastery.plans.reference_sql import ORACLE_SQL
from tests import compare

QUERY_FUNCTIONS = {name: next(getattr(m, name) for m in (batch, jobs, stream_jobs) if hasattr(m, name)) for name in ORACLE_SQL}
QUERY_FUNCTIONS["menu_table_reload"] = batch.menu_reload_rows

IGNORED_COLUMNS: set[str] = set()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, compare.duckdb_for(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference(spark, tables, name):
    folder, con = tables
    df = QUERY_FUNCTIONS[name](spark, folder)
    cols = [c for c in df.columns if c not in IGNORED_COLUMNS]
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duckdb(con, ORACLE_SQL[name], cols)
    only_got, only_want, n_got, n_want = compare.diff(got, want)
    assert (n_got, n_want) == (0, 0), f"{name}: extra {only_got} missing {only_want}"
