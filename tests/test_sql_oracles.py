"""Every job that has a SQL statement of what it returns must agree with that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import duck, rows
from tickerlake.plans import capture, history, ingest, performance, screen, valuation

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tickerlake", "plans")
MODULES = [capture, ingest, history, performance, screen, valuation]
# Levels are products of thousands of factors, so they agree in proportion and not to a fixed decimal.
COMPOUNDED = ["industry_index"]
STATEMENTS = sorted({f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")} - set(COMPOUNDED))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql(spark, name, where):
    from conftest import data_root

    root = os.path.join(data_root(), where)
    df = job(name)(spark, root)
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        res = duck(root).execute(fh.read())
    assert df.columns == [d[0] for d in res.description]
    assert rows(df.collect()) == rows(res.fetchall())


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", COMPOUNDED)
def test_compounded_values_match_sql(spark, name, where):
    from conftest import data_root

    root = os.path.join(data_root(), where)
    df = job(name)(spark, root)
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        res = duck(root).execute(fh.read())
    assert df.columns == [d[0] for d in res.description]
    got, want = sorted(tuple(r) for r in df.collect()), sorted(res.fetchall())
    keys = [[v for v in r if not isinstance(v, float)] for r in got]
    assert keys == [[v for v in r if not isinstance(v, float)] for r in want]
    values = [[v for r in side for v in r if isinstance(v, float)] for side in (got, want)]
    assert values[0] == pytest.approx(values[1], rel=1e-10, abs=1e-12)
