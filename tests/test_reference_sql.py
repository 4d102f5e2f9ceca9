"""Every deterministic query against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from compare import diff_rows, duck
from conftest import data_dir
from meterlake.plans import jobs
from meterlake.plans.reference_sql import REFERENCE_SQL

SCALES = ["sf0.001", "sf0.01"]


def _dirs():
    base = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
    out = [f"{base}/{s}" for s in SCALES]
    odd = os.path.join(base, "odd") if base else ""
    if odd and os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("source", _dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, source):
    data_dir()
    got = getattr(jobs, name)(spark, source).collect()
    want = duck(source).execute(REFERENCE_SQL[name]).fetchall()
    diffs = diff_rows(got, want)
    assert not diffs, "\n".join(diffs)
