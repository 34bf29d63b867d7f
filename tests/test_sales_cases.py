"""Edge cases of popularity, hourly leaders and combo meals on small built inputs."""

from pyspark.sql import functions as F

from tests.helpers import at, lines
from tillsight.operators import baskets, popularity, reports, traffic


def test_leader_runs_bridge_missing_hours_and_keep_one_hour_runs(spark):
    leaders = spark.createDataFrame([(8, "A"), (9, "A"), (10, "B"), (11, "A"), (12, "A"), (14, "A")],
                                    "hour INT, location STRING")
    runs = sorted(tuple(r) for r in traffic.leader_runs(leaders).collect())
    assert runs == [(8, 9, "A"), (10, 10, "B"), (11, 14, "A")]
    points = sorted(tuple(r) for r in traffic.leader_change_points(leaders).collect())
    assert points == [(8, "A"), (9, "A"), (10, "B"), (11, "A"), (14, "A")]
    assert traffic.runs_text(traffic.leader_runs(leaders)).first()["runs"] == "8-9 A, 10-10 B, 11-14 A"


def test_leaders_join_on_hour_and_count(spark):
    counts = spark.createDataFrame([(8, "A", 5), (8, "B", 3), (9, "A", 3), (9, "B", 1)],
                                   "hour INT, location STRING, items_sold BIGINT")
    got = sorted((r.hour, r.location) for r in traffic.hourly_leaders_with_ties(counts).collect())
    assert got == [(8, "A"), (9, "A")]


def test_tied_hour_leader_is_smallest_name_and_ties_are_kept(spark):
    counts = spark.createDataFrame([(8, "B", 2), (8, "A", 2)], "hour INT, location STRING, items_sold BIGINT")
    assert traffic.hourly_leader(counts).first()["location"] == "A"
    assert sorted(r.location for r in traffic.hourly_leaders_with_ties(counts).collect()) == ["A", "B"]


def test_most_popular_item_ignores_nulls_and_breaks_ties_by_code_point(spark):
    df = lines(spark, [{"item": None}, {"item": None}, {"item": "Fry"}])
    assert tuple(popularity.most_popular_item(df).first()) == ("Fry", 1)
    tied = lines(spark, [{"item": "b"}, {"item": "B"}, {"item": "a"}])
    assert popularity.most_popular_item(tied).first()["item"] == "B"
    assert popularity.most_popular_item(lines(spark, [{"item": None}])).count() == 0


def _basket(spark, items):
    return lines(spark, [{"ts": at("12:00"), "location": "State Street", "employee_id": 7, "item_id": i}
                         for i in items])


def test_combo_counts_per_basket(spark):
    cases = [([1, 2, 3], 1), ([1, 2, 3, 4], 1), ([1, 1, 2, 2, 3, 4], 2), ([1, 3, 4], 0),
             ([1, 1, 1, 2, 4, 4], 1), ([1, 2, 5], 0), ([1, 1, 2, 2, 3, 3, 5], 2)]
    for items, expected in cases:
        assert baskets.combo_total(_basket(spark, items)).first()["combos"] == expected, items


def test_combo_total_is_zero_without_lines_in_the_month(spark):
    df = lines(spark, [{"ts": at("12:00"), "location": "State Street", "employee_id": 7, "item_id": 1}])
    assert baskets.combo_total(df, month=5).first()["combos"] == 0


def test_fused_combo_total_equals_staged_steps(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/pos_lines.parquet")
    fused = baskets.combo_total(df).first()["combos"]
    summary = baskets.basket_summary(baskets.filter_location_month(df))
    staged = baskets.complete_baskets(summary).agg(F.coalesce(F.sum("min_items"), F.lit(0))).first()[0]
    assert fused == staged


def test_results_do_not_depend_on_partitioning(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/pos_lines.parquet")
    shuffled = df.repartition(13, F.rand(seed=3))
    a = reports.sales_questions_report(df).first()
    b = reports.sales_questions_report(shuffled).first()
    assert a == b


def test_folded_spellings_lead_together_under_the_main_spelling(spark):
    rows = ([{"ts": at("10:00"), "location": "Central"}] * 2 + [{"ts": at("10:15"), "location": "central "}] * 2
            + [{"ts": at("10:30"), "location": "North"}] * 3 + [{"ts": at("11:00"), "location": "Central"}]
            + [{"ts": None, "location": "North"}, {"ts": at("11:00"), "location": None}])
    df = lines(spark, rows)
    plain = sorted(tuple(r) for r in traffic.leader_runs(traffic.hourly_leader(traffic.hourly_counts(df))).collect())
    assert plain == [(10, 10, "North"), (11, 11, "Central")]
    assert sorted(tuple(r) for r in traffic.canonical_busiest_hours(df).collect()) == [(10, 11, "Central", 5)]


def test_untimed_lines_count_for_the_busiest_store_but_never_lead_an_hour(spark):
    rows = ([{"ts": None, "location": "North"}] * 3 + [{"ts": at("00:00"), "location": "Central"}] * 2
            + [{"ts": at("01:00"), "location": "Central"}, {"ts": at("02:00"), "location": "North"}])
    got = reports.busy_hours_report(lines(spark, rows)).collect()[0]
    assert (got.busiest_location, got.items_sold) == ("North", 4)
    assert got.runs == "0-1 Central, 2-2 North"


def test_near_combo_baskets_name_the_missing_category(spark):
    def basket(hhmm, *items, employee_id=1, day=0):
        return [{"ts": at(hhmm, day=day), "location": "Central", "employee_id": employee_id, "item_id": i}
                for i in items]
    rows = (basket("10:00", 1, 2)            # burger and fry: short of a beverage
            + basket("10:15", 3, 4)          # drink and shake pool into one category: not near
            + basket("10:30", 1, 99, 4)      # an unknown item does not count: short of a fry
            + basket("10:45", 1, 2, 3)       # a whole combo
            + basket("11:00", 1, 2, employee_id=None)  # no employee, so not a basket
            + basket("10:00", 2, 3, day=30))  # next month: short of a burger
    got = sorted(tuple(r)[2:] for r in baskets.near_combo_baskets(lines(spark, rows)).collect())
    assert got == [(1, 1, 1, 0, 0), (4, 2, 0, 1, 1)]
