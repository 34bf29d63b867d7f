"""Combo candidates, demand forecasts, the employee directory and uniform names on rows built by hand."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, lines
from tests.test_enrichment_cases import RECORD_DDL
from tillsight.operators import enrichment, forecast, itemsets, main_names
from tillsight.plans import sales
from tillsight.sources.tables import pos_lines, published

MENU = [(i, f"Item {i}") for i in range(1, 8)]


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame(MENU, "item_id BIGINT, item STRING")


@pytest.mark.parametrize("min_support", [0.02, 0.15, 0.9])
def test_itemsets_match_a_count_of_all_subsets(spark, menu, min_support):
    rng = random.Random(7)
    rows, baskets = [], defaultdict(set)
    for i in range(300):
        key = (at("08:00", day=i % 25), rng.choice(["North", None]), i)
        wanted = [1, 2, 3] if rng.random() < 0.3 else []
        for item in wanted + rng.choices([1, 2, 3, 4, 5, 6, 7, 99, None], k=rng.randint(1, 4)):
            rows.append({"ts": key[0], "location": key[1], "employee_id": key[2], "item_id": item})
            if key[1] and item in range(1, 8):
                baskets[key].add(item)
    counts = Counter(s for b in baskets.values() for n in range(1, 8) for s in itertools.combinations(sorted(b), n))
    support = {s: n / len(baskets) for s, n in counts.items()}
    expected = {}
    for items, share in support.items():
        if len(items) > 1 and share >= min_support:
            lift = share
            for i in items:
                lift /= support[i,]
            expected[items] = ([f"Item {i}" for i in items], counts[items], pytest.approx(share), pytest.approx(lift))
    got = itemsets.combo_meal_candidates(lines(spark, rows), menu, min_support).collect()
    assert {tuple(r.item_ids): tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert all(s in expected for items in expected for n in range(2, len(items)) for s in itertools.combinations(items, n))


def test_no_baskets_give_no_itemsets(spark, menu):
    assert itemsets.combo_meal_candidates(lines(spark, [{"item_id": 1}]), menu).count() == 0
    with pytest.raises(ValueError):
        itemsets.combo_meal_candidates(lines(spark, [{"item_id": 1}]), menu, 0)


def _daily(spark, counts):
    """Lines at noon: ``counts`` gives how many for each (store, days before 30 June)."""
    last = dt.datetime(2024, 6, 30, 12)
    return lines(spark, [{"ts": last - dt.timedelta(days=back), "location": store}
                         for (store, back), n in counts.items() for _ in range(n)])


def test_steady_sales_are_forecast_exactly_and_new_stores_are_covered(spark):
    counts = {("North", back): 1 + (back % 7) for back in range(140)}
    counts |= {(" north", 3): 4, ("New", 5): 2, ("Once", 60): 3}
    got = forecast.store_demand_forecast(_daily(spark, counts))
    rows = {(r.location, r.sale_date): r for r in got.collect()}
    assert Counter((r.period, r.location) for r in rows.values()) == {
        ("backtest", "North"): 28, ("plan", "North"): 28, ("backtest", "Once"): 28, ("plan", "Once"): 28, ("plan", "New"): 28}
    today = dt.date(2024, 6, 30)
    for back in range(28):
        r = rows["North", today - dt.timedelta(days=back)]
        assert (r.forecast_lines, r.actual_lines) == (1 + back % 7, 1 + back % 7 + 4 * (back == 3))
    assert all(r.actual_lines is None for r in rows.values() if r.period == "plan")
    assert rows["New", today + dt.timedelta(days=1)].forecast_lines == 0
    assert rows["New", today - dt.timedelta(days=5 - 7)].forecast_lines > 0  # the weekday of its only sale


def test_a_lasting_change_makes_old_dates_count_less(spark):
    counts = {("North", back): 2 if back > 90 else 20 for back in range(300)}
    got = forecast.store_demand_forecast(_daily(spark, counts)).where("period = 'plan'").agg(F.avg("forecast_lines")).first()[0]
    assert got > 14  # the plain mean is 7.5


def test_a_forecast_needs_an_earlier_date(spark):
    assert forecast.store_demand_forecast(lines(spark, [{"location": "North"}])).count() == 0
    got = forecast.store_demand_forecast(_daily(spark, {("North", 0): 3}))
    assert {(r.period, r.forecast_lines) for r in got.collect()} == {("plan", 3.0), ("plan", 0.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_the_backtest_is_about_as_good_as_plain_weekday_means(spark, data_root, folder):
    got = sales.store_demand_forecast(spark, f"{data_root}/{folder}").where("period = 'backtest'").cache()
    per_day = forecast.daily_store_lines(pos_lines(spark, f"{data_root}/{folder}")).cache()
    first, last = per_day.agg(F.min("sale_date"), F.max("sale_date")).first()
    start = last - dt.timedelta(days=27)
    days = Counter((first + dt.timedelta(days=i)).weekday() for i in range((start - first).days))
    sums = Counter()
    for r in per_day.where(F.col("sale_date") < F.lit(start)).collect():
        sums[r.location, r.sale_date.weekday()] += r.n_lines
    rows = got.collect()
    assert len(rows) == 28 * len({s for s, _ in sums}) and all(r.forecast_lines >= 0 for r in rows)
    own = sum((r.forecast_lines - r.actual_lines) ** 2 for r in rows)
    plain = sum((sums[r.location, r.sale_date.weekday()] / days[r.sale_date.weekday()] - r.actual_lines) ** 2 for r in rows)
    assert own <= 1.1 * plain


def test_directory_keeps_the_latest_value_to_trust(spark):
    day, fix = [dt.datetime(2024, 5, d) for d in range(1, 6)], {"employee_name": False}
    hired = dt.date(2020, 1, 1)
    # Made-up directory records and replies for the test.
    records = spark.createDataFrame([
        (1, 10, "Anna", "North", "cook", hired, "a@example.net", None, None, day[0], None),
        (2, 10, "ANNA", None, "clerk", None, None, None, None, day[1], fix),
        (3, 10, "anna l", "South", "chef", None, "b@example.net", None, None, day[2], {**fix, "email": None, "role": False}),
        (4, 10, "Zoe", "East", "lead", None, None, None, None, day[2], {**fix, "location": True}),
        (5, 11, "bob", None, None, hired, None, None, None, day[3], {**fix, "hired_on": None}),
        (6, 12, "X", None, None, None, None, None, None, day[4], fix)], RECORD_DDL)
    replies = spark.createDataFrame([
        (1, 2, 1, '{"employee_name": "Anna Lee"}'), (2, 3, 1, "no"), (3, 5, 1, '{"employee_name": "Bob", "hired_on": null}')],
        "reply_id BIGINT, record_id BIGINT, attempt INT, reply STRING")
    got = enrichment.current_directory(records, enrichment.validate_replies(replies, records))
    assert {tuple(r) for r in got.collect()} == {
        (10, "Anna Lee", "East", "lead", hired, "b@example.net", None, 4, day[2]),
        (11, "Bob", None, None, None, None, None, 1, day[3]),
        (12, None, None, None, None, None, None, 1, day[4])}


def test_uniform_names_keep_every_line(spark, menu):
    rows = [("North", 1, 7, "Ann", "item one"), ("north ", 1, 7, "Ann", None), ("NORTH", None, 7, None, "Cup"),
            (" north  ", 99, 7, "ann", "Mug"), (None, 2, 8, None, "x"), ("East  Side", 2, None, "Walk-in", "x"),
            ("east side", 2, 9, "b", "x"), ("east side", 2, 9, "B", "x"), ("north ", 2, 9, None, "x")]
    df = lines(spark, [dict(zip(("location", "item_id", "employee_id", "employee_name", "item"), r)) for r in rows])
    got = main_names.uniform_names(df, menu)
    assert got.columns == df.columns
    assert Counter((r.location, r.item_id, r.employee_id, r.employee_name, r.item) for r in got.collect()) == Counter([
        ("north ", 1, 7, "Ann", "Item 1"), ("north ", 1, 7, "Ann", "Item 1"), ("north ", None, 7, "Ann", "Cup"),
        ("north ", 99, 7, "Ann", "Mug"), (None, 2, 8, None, "Item 2"), ("east side", 2, None, "Walk-in", "Item 2"),
        ("east side", 2, 9, "B", "Item 2"), ("east side", 2, 9, "B", "Item 2"), ("north ", 2, 9, "B", "Item 2")])


def test_uniform_names_are_counted_in_one_pass(spark, menu, tmp_path):
    rows = [{"location": place, "employee_id": n, "employee_name": name} for place, n, name in [
        ("North", 7, "Ann"), ("north", 7, "ann"), ("north", 7, "ann"), (None, None, None), ("", 8, ""), (None, None, "Walk-in")]]
    lines(spark, rows).write.parquet(str(tmp_path / "sale-lines"))
    df = spark.read.parquet(str(tmp_path / "sale-lines"))
    got = main_names.uniform_names(df, menu)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [ts#") == 1
    assert Counter((r.location, r.employee_id, r.employee_name) for r in got.collect()) == Counter([
        ("north", 7, "ann"), ("north", 7, "ann"), ("north", 7, "ann"), (None, None, None), ("", 8, ""), (None, None, "Walk-in")])
    counts = main_names.text_counts(df)
    for names in (main_names.store_names, main_names.employee_names):
        assert Counter(names(counts, "n_lines").collect()) == Counter(names(df).collect())


def test_a_published_table_is_replaced_as_a_whole(spark):
    old = published(spark.range(3), "published_numbers")
    published(spark.range(5), "published_numbers")
    assert old.count() == 3 and spark.table("published_numbers").count() == 5
    spark.sql("DROP VIEW published_numbers")
