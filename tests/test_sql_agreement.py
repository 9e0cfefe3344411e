"""Every query that has a SQL statement agrees with it in DuckDB, on the
smallest sample and on the sample with nulls, repeats and repeated keys."""

import duckdb
import pytest

from recoverlake.plans import building_blocks, jobs
from recoverlake.plans.sql_statements import available, statement
from recoverlake.streaming import jobs as streams
from recoverlake.testing import diff, duckdb_rows, duckdb_views, spark_rows

NAMES = available()


def _query(name):
    for module in (jobs, building_blocks, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def con_small(sf_small):
    con = duckdb.connect()
    duckdb_views(con, sf_small)
    return con


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    con = duckdb.connect()
    duckdb_views(con, odd_dir)
    return con


def _check(spark, root, con, name):
    df = _query(name)(spark, root)
    df = df.drop(*[c for c in df.columns if c == "_ingested_ts"])
    problem = diff(spark_rows(df), duckdb_rows(con, statement(name)))
    assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("name", NAMES)
def test_small_sample(spark, sf_small, con_small, name):
    _check(spark, sf_small, con_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, con_odd, name):
    _check(spark, odd_dir, con_odd, name)
