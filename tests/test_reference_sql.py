"""Every query that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import inspect

import pytest

from regiscope.queries import departments, geography
from support import tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    path = tables_dir(folder)
    approx = {r.dpt: r.legal_units_estimate for r in departments.approx_distinct_legal_units_by_department(spark, path).collect()}
    exact = {r.dpt: r.legal_units for r in departments.department_totals(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for dpt, n in exact.items():
        assert abs(approx[dpt] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quantile_domain_within_rank_bounds(spark, folder):
    from pyspark.sql import functions as F

    from regiscope.operators import counts

    path = tables_dir(folder)
    kept = counts.filter_frequent_values(geography._postal_top(spark, path), "label", 0.2)
    bounds = kept.agg(
        F.floor(counts.exact_quantile_expr("total", 0.79)).alias("lo"),
        F.floor(counts.exact_quantile_expr("total", 0.81)).alias("hi"),
    ).collect()[0]
    (est,) = geography.approx_quantile_domain(spark, path).collect()
    assert bounds.lo <= est.intensity_max_estimate <= bounds.hi
