"""Name spellings, basket price checks, refund rates, file reloads and staffing, on small hand-built lines."""

import unicodedata

from tests.helpers import at, lines
from tillsight.operators import quality, summaries


def _menu(spark):
    return spark.createDataFrame([(1, "Burger", 5.5), (2, "Fry", 2.75), (3, "Drink", 1.95)],
                                 "item_id bigint, item string, base_price double")


def test_spellings_fold_unicode_form_spacing_and_case(spark):
    composed = "José Peña"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = ([{"employee_id": 7, "employee_name": composed}] * 3
            + [{"employee_id": 7, "employee_name": decomposed}] * 2
            + [{"employee_id": 7, "employee_name": "  JOSÉ   PEÑA "}]
            + [{"employee_id": 7, "employee_name": None}, {"employee_id": None, "employee_name": composed}]
            + [{"employee_id": 8, "employee_name": "Ana"}, {"employee_id": 8, "employee_name": "Anna"}])
    got = {(r.employee_id, r.employee_name): r for r in quality.employee_name_spellings(lines(spark, rows)).collect()}
    assert set(got) == {(7, composed), (7, decomposed), (7, "  JOSÉ   PEÑA "), (8, "Ana"), (8, "Anna")}
    assert {got[k].name_key for k in got if k[0] == 7} == {"josé peña"}
    assert [got[(7, composed)].n_lines, got[(7, decomposed)].n_lines] == [3, 2]
    assert {(r.main_name, r.n_spellings, r.n_keys) for k, r in got.items() if k[0] == 7} == {(composed, 3, 1)}
    # A tie between spellings goes to the smallest text; different names give two keys.
    assert {(r.main_name, r.n_spellings, r.n_keys) for k, r in got.items() if k[0] == 8} == {("Ana", 2, 2)}


def test_price_check_lists_only_fully_priced_baskets_that_differ(spark):
    rows = [
        # Charged at list price: not listed.
        {"ts": at("10:00"), "location": "Central", "employee_id": 1, "item_id": 1, "price": 5.5},
        {"ts": at("10:00"), "location": "Central", "employee_id": 1, "item_id": 2, "price": 2.75},
        # A promotional burger and a refunded drink.
        {"ts": at("10:15"), "location": "Central", "employee_id": 1, "item_id": 1, "price": 4.0},
        {"ts": at("10:15"), "location": "Central", "employee_id": 1, "item_id": 3, "price": -1.95},
        # Two off-price lines that cancel out: totals agree, so not listed.
        {"ts": at("10:30"), "location": "Central", "employee_id": 1, "item_id": 1, "price": 6.0},
        {"ts": at("10:30"), "location": "Central", "employee_id": 1, "item_id": 2, "price": 2.25},
        # A missing price or an unknown item leaves the basket unchecked.
        {"ts": at("10:45"), "location": "Central", "employee_id": 1, "item_id": 1, "price": None},
        {"ts": at("10:45"), "location": "Central", "employee_id": 1, "item_id": 2, "price": 1.0},
        {"ts": at("11:00"), "location": "Central", "employee_id": 1, "item_id": 99, "price": 1.0},
        {"ts": at("11:00"), "location": "Central", "employee_id": 1, "item_id": None, "price": 1.0},
        # Lines without a basket key are not baskets.
        {"ts": at("11:15"), "location": None, "employee_id": 1, "item_id": 1, "price": 1.0},
        {"ts": at("11:15"), "location": "Central", "employee_id": None, "item_id": 1, "price": 1.0},
        # The same lines at another store form their own basket.
        {"ts": at("10:00"), "location": "State Street", "employee_id": 1, "item_id": 3, "price": 1.0},
    ]
    got = sorted(tuple(r) for r in quality.basket_price_check(lines(spark, rows), _menu(spark)).collect())
    assert got == [
        (at("10:00"), "State Street", 1, 1, 1.0, 1.95, -0.95, 1),
        (at("10:15"), "Central", 1, 2, 2.05, 7.45, -5.4, 2),
    ]


def test_price_check_matches_brute_force_per_basket(spark, data_root):
    folder = f"{data_root}/odd"
    pos = spark.read.parquet(f"{folder}/pos_lines.parquet")
    menu = spark.read.parquet(f"{folder}/menu_items.parquet")
    got = {(r.ts, r.location, r.employee_id): round(r.difference, 6)
           for r in quality.basket_price_check(pos, menu).collect()}
    listed = {r.item_id: r.base_price for r in menu.collect()}
    baskets = {}
    for r in pos.select("ts", "location", "employee_id", "item_id", "price").collect():
        if r.ts is None or r.location is None or r.employee_id is None:
            continue
        baskets.setdefault((r.ts, r.location, r.employee_id), []).append((r.item_id, r.price))
    want = {}
    for key, items in baskets.items():
        if any(p is None or i not in listed for i, p in items):
            continue
        cents = sum(round(p * 100) for _, p in items) - sum(round(listed[i] * 100) for i, _ in items)
        if cents != 0:
            want[key] = round(cents / 100, 6)
    assert got == want


def test_refund_rates_count_every_line_of_the_month(spark):
    rows = [{"ts": at("10:00"), "employee_id": 1, "price": 5.5}, {"ts": at("10:15"), "employee_id": 1, "price": 0.0},
            {"ts": at("10:30"), "employee_id": 1, "price": -2.75}, {"ts": at("10:45"), "employee_id": 1, "price": None},
            {"ts": at("10:00", day=30), "employee_id": 1, "price": 1.0},
            {"ts": None, "employee_id": 1, "price": -1.0}, {"ts": at("11:00"), "employee_id": None, "price": -1.0}]
    got = sorted(tuple(r) for r in quality.employee_refund_rates(lines(spark, rows)).collect())
    assert [g[2:] for g in got] == [(4, 1, 1, -2.75, 0.5), (1, 0, 0, 0.0, 0.0)]
    assert [(g[0], g[1].month) for g in got] == [(1, 4), (1, 5)]


def test_reloads_are_compared_row_for_row_with_nulls_equal(spark):
    day1, day2, day3 = (at("09:00", day=d) for d in (1, 2, 3))
    base = {"ts": at("08:00"), "location": "Central", "employee_id": 1, "item_id": 1, "item": None, "price": 5.5}
    changed = dict(base, price=4.5)
    rows = ([dict(base, source_file="a", ingested_at=day1)] * 2 + [dict(base, source_file="a", ingested_at=day2)]
            + [dict(base, source_file="b", ingested_at=day1), dict(base, source_file="b", ingested_at=day3),
               dict(changed, source_file="b", ingested_at=day3)]
            + [dict(base, source_file="c", ingested_at=day1)])
    got = sorted(tuple(r) for r in quality.reloaded_till_files(lines(spark, rows)).collect())
    assert [(g[0], g[1], g[4], g[5], g[6]) for g in got] == [("a", 2, 2, 1, 0), ("b", 2, 1, 2, 1)]
    assert (got[1][2].day, got[1][3].day) == (day1.day, day3.day)


def test_staffing_counts_each_employee_once_per_date_hour(spark):
    rows = ([{"ts": at("10:00"), "location": "Central", "employee_id": 1}] * 3
            + [{"ts": at("10:30"), "location": "Central", "employee_id": 2},
               {"ts": at("10:00", day=1), "location": "Central", "employee_id": 1},
               {"ts": at("11:00"), "location": "Central", "employee_id": None},
               {"ts": None, "location": "Central", "employee_id": 1}])
    got = {r.hour: tuple(r)[2:] for r in summaries.staffing_by_location_hour(lines(spark, rows)).collect()}
    assert got == {10: (2, 3, 5, 1.5, 5 / 3), 11: (1, 0, 1, 0.0, None)}


def test_repeated_rows_are_counted_only_after_the_lines_are_shuffled(spark):
    found = quality.repeated_pos_rows(lines(spark, [{"item_id": 1}, {"item_id": 1}, {"item_id": 2}]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[plan.rindex("Aggregate"):]
    assert [(r.item_id, r.n_copies) for r in found.collect()] == [(1, 2)]
