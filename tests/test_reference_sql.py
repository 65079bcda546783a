"""Every report with reference SQL returns what DuckDB returns on the same landing tables."""

import pytest

from fabyield.plans import feature_reports, landing_reports, limit_reports, matrix_reports, yield_reports
from fabyield.plans.sql import available, reference_sql
import oracle

MODULES = (matrix_reports, yield_reports, landing_reports, feature_reports, limit_reports)


def _report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, name):
    data = f"{data_root}/sf0.001"
    got = _report(name)(spark, data).toPandas()
    want = oracle.duckdb_result(reference_sql(name), data)
    assert oracle.diff(got, want) == []
