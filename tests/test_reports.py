"""Report jobs against their reference SQL on the given tables, and the small hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck, rows_of, sql_rows
from terrapulse.operators import activity as act
from terrapulse.operators import trends as tr
from terrapulse.plans import audits, community, exports, growth, mapping, raw, reports

PAIRS = [
    (reports.users_mapped, reports.MAPPED_MEMBERS_SQL),
    (reports.posts_mapped, reports.MAPPED_POSTS_SQL),
    (reports.comments_mapped, reports.MAPPED_COMMENTS_SQL),
    (reports.classified_posts, reports.CLASSIFIED_POSTS_SQL),
    (reports.mapped_activity_by_kind, reports.MAPPED_ACTIVITY_SQL),
    (reports.report_countries, reports.REPORT_COUNTRIES_SQL),
    (reports.observed_quarters, reports.OBSERVED_QUARTERS_SQL),
    (reports.active_quarters_per_country, reports.ACTIVE_QUARTERS_SQL),
    (reports.post_type_counts_dense, reports.POST_TYPE_COUNTS_DENSE_SQL),
    (reports.comment_counts_dense, reports.COMMENT_COUNTS_DENSE_SQL),
    (reports.question_report, reports.QUESTION_REPORT_SQL),
    (reports.answer_report, reports.ANSWER_REPORT_SQL),
    (reports.dense_activity_report, reports.DENSE_REPORT_SQL),
    (reports.sparse_activity_report, reports.SPARSE_REPORT_SQL),
    (growth.growth_ranking, growth.GROWTH_RANKING_SQL),
    (growth.trend_rank, growth.TREND_RANK_SQL),
    (growth.series_index, growth.SERIES_INDEX_SQL),
    (growth.trend_fit, growth.TREND_FIT_SQL),
    (growth.trend_curves, growth.TREND_CURVES_SQL),
    (growth.relative_growth_ranking, growth.RELATIVE_GROWTH_SQL),
    (growth.growth_quality, growth.GROWTH_QUALITY_SQL),
    (growth.trend_quality, growth.TREND_QUALITY_SQL),
    (community.first_answer_times, community.FIRST_ANSWER_TIMES_SQL),
    (community.tag_growth_by_country, community.TAG_GROWTH_SQL),
    (community.contributor_retention, community.CONTRIBUTOR_RETENTION_SQL),
    (community.answer_flows, community.ANSWER_FLOWS_SQL),
    (community.growth_drivers, community.GROWTH_DRIVERS_SQL),
    (growth.country_share_by_quarter, growth.COUNTRY_SHARE_SQL),
    (audits.join_retention, audits.JOIN_RETENTION_SQL),
    (audits.duplicate_mapping_keys, audits.DUPLICATE_MAPPING_KEYS_SQL),
    (audits.duplicate_mapped_users, audits.DUPLICATE_MAPPED_USERS_SQL),
    (audits.location_mapping_coverage, audits.LOCATION_COVERAGE_SQL),
    (audits.country_activity_totals, audits.COUNTRY_TOTALS_SQL),
    (audits.top_contributors_per_country, audits.TOP_CONTRIBUTORS_SQL),
    (audits.dropped_activity_breakdown, audits.DROPPED_ACTIVITY_SQL),
    (audits.calendar_losses, audits.CALENDAR_LOSSES_SQL),
    (audits.country_activity_span, audits.COUNTRY_SPAN_SQL),
    (audits.quarter_over_quarter_change, audits.QUARTER_CHANGE_SQL),
    (audits.cumulative_activity, audits.CUMULATIVE_SQL),
    (audits.yearly_report, audits.YEARLY_SQL),
    (audits.answer_question_ratio, audits.ANSWER_RATIO_SQL),
    (exports.location_frequency_export, exports.LOCATION_FREQUENCY_SQL),
    (exports.escaped_tsv_round_trip, exports.LOCATION_FREQUENCY_SQL),
    (exports.mapping_file_round_trip, exports.MAPPINGS_SQL),
    (exports.report_file_load, exports.REPORT_FILE_LOAD_SQL),
    (raw.record_width_violations, raw.RECORD_WIDTH_VIOLATIONS_SQL),
    (raw.bad_id_records, raw.BAD_ID_RECORDS_SQL),
    (raw.comment_owner_cleaning, raw.COMMENT_OWNER_CLEANING_SQL),
    (raw.record_file_round_trip, reports.MAPPED_MEMBERS_SQL),
    (raw.record_timestamp_parsing, raw.RECORD_TIMESTAMP_PARSING_SQL),
    (raw.dump_users_typed, raw.DUMP_USERS_TYPED_SQL),
    (raw.dump_posts_typed, raw.DUMP_POSTS_TYPED_SQL),
    (raw.dump_comments_typed, raw.DUMP_COMMENTS_TYPED_SQL),
    (raw.dump_activity_report, raw.DUMP_ACTIVITY_REPORT_SQL),
    (raw.dump_strict_validation, raw.DUMP_STRICT_VALIDATION_SQL),
    (mapping.city_tokens, mapping.CITY_TOKENS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_bag(rows_of(job(spark, sf001)), sql_rows(duck(sf001), sql))


ODD_PAIRS = [p for p in PAIRS if p[0] in (
    reports.users_mapped, reports.posts_mapped, reports.dense_activity_report, reports.sparse_activity_report,
    growth.growth_ranking, audits.join_retention, audits.dropped_activity_breakdown, exports.escaped_tsv_round_trip,
    exports.mapping_file_round_trip, raw.bad_id_records, raw.record_width_violations, audits.top_contributors_per_country,
)]


@pytest.mark.parametrize("job,sql", ODD_PAIRS, ids=[j.__name__ for j, _ in ODD_PAIRS])
def test_odd_tables_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_bag(rows_of(job(spark, odd_dir)), sql_rows(duck(odd_dir), sql))


def test_staged_and_aggregated_dense_reports_agree(spark, sf001):
    staged = reports.dense_activity_report(spark, sf001)
    from terrapulse.plans.inputs import SiteTables

    t = SiteTables(spark, sf001)
    direct = act.dense_report(t.users(), t.posts(), t.comments(), t.mappings())
    assert rows_of(staged) == rows_of(direct)


def test_dense_totals_equal_sparse_totals_inside_calendar(spark, sf001):
    from terrapulse.operators.periods import in_calendar
    from terrapulse.plans.inputs import SiteTables

    t = SiteTables(spark, sf001)
    sparse = act.sparse_report(t.users(), t.posts(), t.comments(), t.mappings()).where(in_calendar())
    dense = act.dense_report(t.users(), t.posts(), t.comments(), t.mappings())
    s = {r["kind"]: r["t"] for r in sparse.groupBy("kind").agg(F.sum("count").alias("t")).collect()}
    d = {r["kind"]: r["t"] for r in dense.groupBy("kind").agg(F.sum("count").alias("t")).collect()}
    assert s == d


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def small_site(spark):
    """A made-up site: two mapped locations, one member whose location differs in case, one without."""
    mappings = spark.createDataFrame([("Oslo", "Norway"), ("Lima", "Peru")], "location string, country string")
    users = spark.createDataFrame([(1, "Oslo"), (2, "oslo"), (3, None)], "id bigint, location string")
    posts = spark.createDataFrame(
        [
            (1, 1, _ts("2020-01-01T00:00:00"), 1),
            (2, 1, _ts("2020-03-31T23:59:59.999"), 1),
            (3, 1, _ts("2020-10-01T00:00:00"), 1),
            (4, 1, _ts("2020-10-01T00:00:00"), 1),
            (5, 1, _ts("2020-10-01T00:00:00"), 1),
            (6, 1, _ts("2020-10-01T00:00:00"), 1),
            (7, 2, _ts("2020-04-01T00:00:00"), 1),
            (8, 5, _ts("2020-04-01T00:00:00"), 1),
            (9, 1, _ts("2020-04-01T00:00:00"), 2),
            (10, 1, _ts("2020-04-01T00:00:00"), 3),
        ],
        "id bigint, post_type_id int, creation_date timestamp_ntz, owner_user_id bigint",
    )
    comments = spark.createDataFrame([], "id bigint, creation_date timestamp_ntz, user_id bigint")
    return users, posts, comments, mappings


def test_small_site_sparse_and_dense_trends(spark, small_site):
    users, posts, comments, mappings = small_site
    sparse = act.sparse_report(users, posts, comments, mappings).where("kind = 'question'")
    assert sorted((r.country, r.year, r.quarter, r["count"]) for r in sparse.collect()) == [
        ("Norway", 2020, 1, 2), ("Norway", 2020, 4, 4)
    ]
    fit = tr.fit_trends(tr.index_series(sparse)).collect()
    assert [(r.country, round(r.slope, 9), round(r.intercept, 9)) for r in fit] == [("Norway", 2.0, 2.0)]

    dense = act.dense_report(users, posts, comments, mappings, start=(2020, 1), end=(2020, 4)).where("kind = 'question'")
    counts = sorted((r.country, r.year, r.quarter, r["count"]) for r in dense.collect())
    assert [c[3] for c in counts if c[0] == "Norway"] == [2, 0, 0, 4]
    assert [c[3] for c in counts if c[0] == "Peru"] == [0, 0, 0, 0]
    fits = {
        r.country: (round(r.slope, 9), round(r.intercept, 9))
        for r in tr.fit_trends(tr.calendar_position(dense, start=(2020, 1))).collect()
    }
    assert fits == {"Norway": (0.6, 0.6), "Peru": (0.0, 0.0)}
