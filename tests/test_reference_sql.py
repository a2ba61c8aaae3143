"""Every report with reference SQL equals it on the sf0.01 exports and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from compare import differences, duckdb_over
from freightlens.plans import oracle, queries

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(f"{data_root}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle.SQL))
def test_report_matches_reference_sql(spark, data_root, connections, folder, name):
    d = f"{data_root}/{folder}"
    diff = differences(getattr(queries, name)(spark, d), connections[folder], oracle.SQL[name])
    assert not diff, "\n".join(diff)
