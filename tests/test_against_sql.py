"""Each job's result equals an independent SQL statement of it.

Streaming jobs are compared by what a reader sees once the stream has read
every message.

Checked at the 0.01 scale and on the small odd copy of the tables, which
holds NULLs, repeated rows and repeated keys in every table.
"""

import os

import pytest

from playpulse.plans import analytics, pipeline, streams
from playpulse.plans.statements import BY_QUERY, REJECTS_BY_QUERY, STREAM_BY_QUERY
from tests.compare import diff, duck, duck_rows, same, spark_rows
from tests.conftest import DATA_DIR

STATEMENTS = {**BY_QUERY, **STREAM_BY_QUERY}
JOBS = {}
for module in (pipeline, analytics, streams):
    for name in {**STATEMENTS, **REJECTS_BY_QUERY}:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

ODD_DIR = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="module")
def odd_con():
    return duck(ODD_DIR)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf_small, con, name):
    df = JOBS[name](spark, sf_small)
    got = spark_rows(df)
    want = duck_rows(con, STATEMENTS[name], df.columns)
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_odd_rows(spark, odd_con, name):
    df = JOBS[name](spark, ODD_DIR)
    got = spark_rows(df)
    want = duck_rows(odd_con, STATEMENTS[name], df.columns)
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(REJECTS_BY_QUERY))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letters_match_apart_from_receipt_time(spark, name, folder):
    tables_dir = os.path.join(DATA_DIR, folder)
    df = JOBS[name](spark, tables_dir).drop("received_at")
    got = spark_rows(df)
    want = duck_rows(duck(tables_dir), REJECTS_BY_QUERY[name], df.columns)
    assert same(got, want), diff(got, want)
