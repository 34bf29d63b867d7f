"""Each job against its reference SQL in DuckDB, on a regular and a dirty data folder."""

import pytest

from tests.compare import assert_same, duck_connection
from tillsight.plans import approx, enrichment, ingest, leaderboard, quality, questions, reports, sales, shifts, staff, streams

CASES = [
    (sales.item_counts, sales.ITEM_COUNTS_SQL),
    (sales.location_counts, sales.LOCATION_COUNTS_SQL),
    (sales.most_popular_item, sales.MOST_POPULAR_ITEM_SQL),
    (sales.busiest_location, sales.BUSIEST_LOCATION_SQL),
    (sales.hourly_counts, sales.HOURLY_COUNTS_SQL),
    (sales.hourly_matrix, sales.HOURLY_MATRIX_SQL),
    (sales.hourly_peak, sales.HOURLY_PEAK_SQL),
    (sales.hourly_leader, sales.HOURLY_LEADER_SQL),
    (sales.hourly_leaders_with_ties, sales.HOURLY_LEADERS_WITH_TIES_SQL),
    (sales.leader_runs, sales.LEADER_RUNS_SQL),
    (sales.leader_change_points, sales.LEADER_CHANGE_POINTS_SQL),
    (sales.daily_hourly_leaders, sales.DAILY_HOURLY_LEADERS_SQL),
    (sales.canonical_busiest_hours, sales.CANONICAL_BUSIEST_HOURS_SQL),
    (sales.time_parts, sales.TIME_PARTS_SQL),
    (sales.categorize_items, sales.CATEGORIZE_ITEMS_SQL),
    (sales.filter_location_month, sales.FILTER_LOCATION_MONTH_SQL),
    (sales.basket_category_counts, sales.BASKET_CATEGORY_COUNTS_SQL),
    (sales.basket_summary, sales.BASKET_SUMMARY_SQL),
    (sales.complete_baskets, sales.COMPLETE_BASKETS_SQL),
    (sales.combo_total, sales.COMBO_TOTAL_SQL),
    (sales.combo_totals_by_location_month, sales.COMBO_TOTALS_BY_LOCATION_MONTH_SQL),
    (sales.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    (sales.near_combo_baskets, sales.NEAR_COMBO_BASKETS_SQL),
    (shifts.transaction_gaps, shifts.TRANSACTION_GAPS_SQL),
    (shifts.flag_long_breaks, shifts.FLAG_LONG_BREAKS_SQL),
    (shifts.shift_spans, shifts.SHIFT_SPANS_SQL),
    (shifts.shift_stats, shifts.SHIFT_STATS_SQL),
    (shifts.active_time, shifts.ACTIVE_TIME_SQL),
    (shifts.long_shifts, shifts.LONG_SHIFTS_SQL),
    (shifts.average_long_break, shifts.AVERAGE_LONG_BREAK_SQL),
    (shifts.long_shift_counts, shifts.LONG_SHIFT_COUNTS_SQL),
    (shifts.max_active_hours, shifts.MAX_ACTIVE_HOURS_SQL),
    (shifts.min_longest_gap, shifts.MIN_LONGEST_GAP_SQL),
    (shifts.hardest_shifts, shifts.HARDEST_SHIFTS_SQL),
    (shifts.shift_length_histogram, shifts.SHIFT_LENGTH_HISTOGRAM_SQL),
    (shifts.shift_metrics, shifts.SHIFT_METRICS_SQL),
    (shifts.shift_report, shifts.SHIFT_REPORT_SQL),
    (shifts.employee_shift_summary, shifts.EMPLOYEE_SHIFT_SUMMARY_SQL),
    (shifts.overnight_shift_splits, shifts.OVERNIGHT_SHIFT_SPLITS_SQL),
    (reports.busy_hours_report, reports.BUSY_HOURS_REPORT_SQL),
    (reports.sales_questions_report, reports.SALES_QUESTIONS_REPORT_SQL),
    (quality.item_mix_by_daypart, quality.ITEM_MIX_BY_DAYPART_SQL),
    (quality.unusual_store_days, quality.UNUSUAL_STORE_DAYS_SQL),
    (sales.employee_combo_rate, sales.EMPLOYEE_COMBO_RATE_SQL),
    (quality.pos_column_profile, quality.POS_COLUMN_PROFILE_SQL),
    (quality.off_grid_lines, quality.OFF_GRID_LINES_SQL),
    (quality.unknown_item_lines, quality.UNKNOWN_ITEM_LINES_SQL),
    (quality.item_text_mismatches, quality.ITEM_TEXT_MISMATCHES_SQL),
    (quality.namesake_employees, quality.NAMESAKE_EMPLOYEES_SQL),
    (quality.repeated_pos_rows, quality.REPEATED_POS_ROWS_SQL),
    (quality.reloaded_till_files, quality.RELOADED_TILL_FILES_SQL),
    (quality.late_arrival_summary, quality.LATE_ARRIVAL_SUMMARY_SQL),
    (quality.refunds_by_location_month, quality.REFUNDS_BY_LOCATION_MONTH_SQL),
    (quality.employee_refund_rates, quality.EMPLOYEE_REFUND_RATES_SQL),
    (quality.off_menu_sales, quality.OFF_MENU_SALES_SQL),
    (quality.daily_location_sales, quality.DAILY_LOCATION_SALES_SQL),
    (quality.staffing_by_location_hour, quality.STAFFING_BY_LOCATION_HOUR_SQL),
    (quality.item_revenue_by_month, quality.ITEM_REVENUE_BY_MONTH_SQL),
    (quality.location_variants, quality.LOCATION_VARIANTS_SQL),
    (quality.canonical_location_counts, quality.CANONICAL_LOCATION_COUNTS_SQL),
    (quality.menu_item_popularity, quality.MENU_ITEM_POPULARITY_SQL),
    (quality.employee_name_spellings, quality.EMPLOYEE_NAME_SPELLINGS_SQL),
    (quality.basket_price_check, quality.BASKET_PRICE_CHECK_SQL),
    (leaderboard.latest_agent_scores, leaderboard.LATEST_AGENT_SCORES_SQL),
    (leaderboard.podium, leaderboard.PODIUM_SQL),
    (leaderboard.podium_slots, leaderboard.PODIUM_SLOTS_SQL),
    (leaderboard.medal_table, leaderboard.MEDAL_TABLE_SQL),
    (leaderboard.employee_sales_podium, leaderboard.EMPLOYEE_SALES_PODIUM_SQL),
    (ingest.ingest_pos_csv, ingest.INGEST_POS_CSV_SQL),
    (ingest.pos_csv_quarantine, ingest.POS_CSV_QUARANTINE_SQL),
    (ingest.load_pos_table, ingest.LOAD_POS_TABLE_SQL),
    (ingest.load_pos_files_once, ingest.LOAD_POS_FILES_ONCE_SQL),
    (enrichment.flagged_fields, enrichment.FLAGGED_FIELDS_SQL),
    (enrichment.parse_responses, enrichment.PARSE_RESPONSES_SQL),
    (enrichment.validate_model_replies, enrichment.VALIDATE_MODEL_REPLIES_SQL),
    (enrichment.enrichment_status_summary, enrichment.ENRICHMENT_STATUS_SUMMARY_SQL),
    (enrichment.apply_record_corrections, enrichment.APPLY_RECORD_CORRECTIONS_SQL),
    (questions.read_only_draft_check, questions.READ_ONLY_DRAFT_CHECK_SQL),
    (questions.draft_attempt_summary, questions.DRAFT_ATTEMPT_SUMMARY_SQL),
    (questions.question_answer_log, questions.QUESTION_ANSWER_LOG_SQL),
    (questions.chart_readiness, questions.CHART_READINESS_SQL),
    (questions.suggest_charts, questions.SUGGEST_CHARTS_SQL),
    (approx.approx_top_items_by_location, approx.APPROX_TOP_ITEMS_BY_LOCATION_SQL),
    (approx.employee_identity_clusters, approx.EMPLOYEE_IDENTITY_CLUSTERS_SQL),
    (sales.combo_meal_candidates, sales.COMBO_MEAL_CANDIDATES_SQL),
    (enrichment.current_employee_directory, enrichment.CURRENT_EMPLOYEE_DIRECTORY_SQL),
    (ingest.clean_sales_table, ingest.CLEAN_SALES_TABLE_SQL),
    (staff.employee_weekly_workload, staff.EMPLOYEE_WEEKLY_WORKLOAD_SQL),
    (staff.contest_score_audit, staff.CONTEST_SCORE_AUDIT_SQL),
    (streams.stream_late_rows, streams.STREAM_LATE_ROWS_SQL),
    (streams.stream_hourly_location_counts, streams.STREAM_HOURLY_LOCATION_COUNTS_SQL),
    (streams.stream_basket_combos, streams.STREAM_BASKET_COMBOS_SQL),
    (streams.stream_shift_sessions, streams.STREAM_SHIFT_SESSIONS_SQL),
    (streams.stream_refund_alerts, streams.STREAM_REFUND_ALERTS_SQL),
    (streams.stream_pos_csv_ingest, streams.STREAM_POS_CSV_INGEST_SQL),
    (streams.stream_agent_score_upsert, streams.STREAM_AGENT_SCORE_UPSERT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_connection(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path, con = folder
    assert_same(job(spark, path), con, sql)
