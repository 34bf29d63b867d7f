"""Approximate answers against exact brute-force answers computed in DuckDB."""

import bisect
import math

import pytest

from tests.compare import duck_connection
from tillsight.plans import approx


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_connection(path)


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = math.ceil(q * n)
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= tolerance * n


def test_distinct_employees_within_five_percent(spark, folder):
    path, con = folder
    exact = dict(((d, loc), n) for d, loc, n in con.sql(
        "SELECT CAST(ts AS DATE), location, COUNT(DISTINCT employee_id) FROM pos_lines "
        "WHERE ts IS NOT NULL AND location IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2").fetchall())
    got = {(r.sale_date, r.location): r.n_employees for r in approx.approx_employees_by_location_day(spark, path).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_basket_size_quantile_ranks(spark, folder):
    path, con = folder
    sizes = {}
    for loc, n in con.sql("SELECT location, COUNT(*) FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL "
                          "AND employee_id IS NOT NULL GROUP BY ts, location, employee_id").fetchall():
        sizes.setdefault(loc, []).append(n)
    got = approx.approx_basket_size_quantiles(spark, path).collect()
    assert {r.location for r in got} == set(sizes)
    for r in got:
        values = sorted(sizes[r.location])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r.location, q, v)


def test_shift_span_quantile_ranks(spark, folder):
    path, con = folder
    spans = {}
    for m, s in con.sql("SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), "
                        "date_sub('second', MIN(ts), MAX(ts)) FROM pos_lines "
                        "WHERE employee_id IS NOT NULL AND ts IS NOT NULL "
                        "GROUP BY employee_id, CAST(ts AS DATE)").fetchall():
        spans.setdefault(m, []).append(s)
    got = approx.approx_shift_span_quantiles(spark, path).collect()
    assert {r.month_start for r in got} == set(spans)
    for r in got:
        values = sorted(spans[r.month_start])
        assert r.n_shifts == len(values)
        assert _rank_ok(values, r.p50_span_s, 0.5) and _rank_ok(values, r.p90_span_s, 0.9)
