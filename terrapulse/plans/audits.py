"""Audits and profiles: what the mapping keeps, loses and multiplies, and derived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.operators import activity as act
from terrapulse.operators import profiles as pf
from terrapulse.operators import trends as tr
from terrapulse.operators.validation import duplicate_keys, fail_if_any
from terrapulse.plans.inputs import SiteTables
from terrapulse.plans.reports import (
    ACTIVITY_SQL,
    DENSE_REPORT_SQL,
    MAPPED_ACTIVITY_SQL,
    MAPPED_MEMBERS_SQL,
    SPARSE_REPORT_SQL,
)

# Reference SQL used by the tests.
DUPLICATE_MAPPING_KEYS_SQL = """
SELECT location, COUNT(*) AS rows, COUNT(DISTINCT country) AS countries
FROM location_mappings GROUP BY location HAVING COUNT(*) > 1
"""

DUPLICATE_MAPPED_USERS_SQL = f"""
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT country) AS countries
FROM ({MAPPED_MEMBERS_SQL}) GROUP BY id HAVING COUNT(*) > 1
"""

JOIN_RETENTION_SQL = f"""
SELECT (SELECT COUNT(*) FROM site_users) AS users,
       (SELECT COUNT(*) FROM site_users WHERE location IS NULL) AS users_null_location,
       (SELECT COUNT(*) FROM ({MAPPED_MEMBERS_SQL})) AS users_mapped,
       (SELECT COUNT(*) FROM site_posts) AS posts_before,
       (SELECT COUNT(*) FROM site_posts p JOIN ({MAPPED_MEMBERS_SQL}) um ON p.owner_user_id = um.id) AS posts_after,
       (SELECT COUNT(*) FROM site_comments) AS comments_before,
       (SELECT COUNT(*) FROM site_comments c JOIN ({MAPPED_MEMBERS_SQL}) um ON c.user_id = um.id) AS comments_after
"""

LOCATION_COVERAGE_SQL = """
SELECT u.location, u.users_count, m.country
FROM (SELECT location, COUNT(*) AS users_count FROM site_users GROUP BY location) u
LEFT JOIN location_mappings m ON u.location = m.location
"""

COUNTRY_SPAN_SQL = f"""
SELECT kind, country,
       CAST(min(year * 4 + quarter - 1) // 4 AS INTEGER) AS first_year, CAST(min(year * 4 + quarter - 1) % 4 + 1 AS INTEGER) AS first_quarter,
       CAST(max(year * 4 + quarter - 1) // 4 AS INTEGER) AS last_year, CAST(max(year * 4 + quarter - 1) % 4 + 1 AS INTEGER) AS last_quarter,
       COUNT(*) AS active_quarters
FROM ({SPARSE_REPORT_SQL}) WHERE year IS NOT NULL GROUP BY kind, country
"""

ACTIVE_MEMBERS_SQL = f"""
SELECT um.country, CAST(year(a.creation_date) AS INTEGER) AS year, CAST(quarter(a.creation_date) AS INTEGER) AS quarter,
       CAST(COUNT(DISTINCT a.author) AS DOUBLE) AS estimated_members
FROM ({ACTIVITY_SQL}) a JOIN ({MAPPED_MEMBERS_SQL}) um ON a.author = um.id
WHERE a.creation_date >= TIMESTAMP '2008-07-01' AND a.creation_date < TIMESTAMP '2022-01-01'
GROUP BY ALL
"""

QUARTER_CHANGE_SQL = f"""
SELECT kind, country, year, quarter, count, previous, count - previous AS change FROM (
  SELECT *, lag(count) OVER (PARTITION BY kind, country ORDER BY year, quarter) AS previous FROM ({DENSE_REPORT_SQL}))
"""

CUMULATIVE_SQL = f"""
SELECT kind, country, year, quarter,
       CAST(sum(count) OVER (PARTITION BY kind, country ORDER BY year, quarter ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM ({DENSE_REPORT_SQL})
"""

YEARLY_SQL = f"""
SELECT kind, country, year, CAST(sum(count) AS BIGINT) AS total FROM ({DENSE_REPORT_SQL}) GROUP BY kind, country, year
UNION ALL
SELECT kind, NULL AS country, year, CAST(sum(count) AS BIGINT) AS total FROM ({DENSE_REPORT_SQL}) GROUP BY kind, year
"""

ANSWER_RATIO_SQL = f"""
SELECT country, year, quarter, questions, answers,
       CASE WHEN questions <> 0 THEN answers / questions END AS ratio FROM (
  SELECT country, year, quarter,
         CAST(sum(CASE WHEN kind = 'question' THEN count ELSE 0 END) AS BIGINT) AS questions,
         CAST(sum(CASE WHEN kind = 'answer' THEN count ELSE 0 END) AS BIGINT) AS answers
  FROM ({DENSE_REPORT_SQL}) GROUP BY country, year, quarter)
"""


def _t(spark: SparkSession, data_dir: str) -> SiteTables:
    return SiteTables(spark, data_dir)


def _activity(t: SiteTables) -> DataFrame:
    return act.union_activity(t.posts(), t.comments())


def _user_countries(t: SiteTables) -> DataFrame:
    return act.map_users(t.users(), t.mappings())


def _dense(t: SiteTables) -> DataFrame:
    return act.dense_report(t.users(), t.posts(), t.comments(), t.mappings())


def duplicate_mapping_keys(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Locations listed more than once in the mapping table; strict mode fails on any."""
    out = duplicate_keys(_t(spark, data_dir).mappings(), "location", "country")
    return fail_if_any(out, "repeated mapping keys") if strict else out


def duplicate_mapped_users(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Member ids occurring more than once in the member-to-country table; strict mode fails on any."""
    out = duplicate_keys(_user_countries(_t(spark, data_dir)), "id", "country")
    return fail_if_any(out, "repeated mapped members") if strict else out


def join_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each mapping join, in one row.

    Each table is read once and counted per member. A member's posts times their mapped rows
    is what the join would give, so joined rows are never made.
    """
    t = _t(spark, data_dir)
    mapped = t.mappings().groupBy("location").agg(F.count(F.lit(1)).alias("mapped"))
    users = t.users().join(mapped, "location", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("location").isNull()).alias("users_null_location"), F.sum("mapped").alias("users_mapped"),
    )
    posts = t.posts().groupBy(F.col("owner_user_id").alias("id")).agg(F.count(F.lit(1)).alias("posts_before"))
    comments = t.comments().groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("comments_before"))
    counts = users.unionByName(posts, allowMissingColumns=True).unionByName(comments, allowMissingColumns=True)
    per_member = counts.groupBy("id").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "id"])
    joined = F.when(F.col("id").isNotNull(), F.col("users_mapped"))
    per_member = per_member.withColumns({"posts_after": F.col("posts_before") * joined, "comments_after": F.col("comments_before") * joined})
    names = ["users", "users_null_location", "users_mapped", "posts_before", "posts_after", "comments_before", "comments_after"]
    return per_member.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])


def location_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per raw location with each country the mapping gives it (or NULL), most members first."""
    t = _t(spark, data_dir)
    return pf.mapping_coverage(t.users(), t.mappings()).orderBy(*pf.frequency_order())


def country_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-span paired questions, answers, comments and distinct active members per country."""
    t = _t(spark, data_dir)
    return pf.country_totals(_activity(t), _user_countries(t))


def dropped_activity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows per kind by why they fall out of the report, or 'mapped'."""
    t = _t(spark, data_dir)
    return pf.drop_reasons(_activity(t), t.users(), t.mappings())


def calendar_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired rows per kind lost to NULL dates, before 2008 Q3, after 2021 Q4, and those inside."""
    t = _t(spark, data_dir)
    return pf.calendar_buckets(_activity(t), _user_countries(t), "2008-07-01 00:00:00", "2022-01-01 00:00:00")


def country_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active quarter and the number of active quarters per kind and country."""
    t = _t(spark, data_dir)
    return pf.series_span(act.sparse_report(t.users(), t.posts(), t.comments(), t.mappings()))


def quarter_over_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each dense series from its previous calendar quarter."""
    return pf.previous_quarter_change(_dense(_t(spark, data_dir)))


def cumulative_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each dense series through the calendar."""
    return pf.running_totals(_dense(_t(spark, data_dir)))


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per kind and country, with an all-country row per kind and year."""
    return pf.yearly_totals(_dense(_t(spark, data_dir)))


def answer_question_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per question for each country and calendar quarter."""
    return pf.answer_ratio(_dense(_t(spark, data_dir)))


def top_contributors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active members of each country (questions, answers and comments combined)."""
    t = _t(spark, data_dir)
    return pf.top_members(_activity(t), _user_countries(t))


def location_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw location spellings grouped by normalized form, with members and mapped variants."""
    t = _t(spark, data_dir)
    return pf.variant_groups(t.users(), t.mappings())


def approx_top_locations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most common non-NULL locations, each count estimated within 0.05% of the members.

    Each task summarizes its members' locations in at most 1,999 counters
    (Misra-Gries), so the shuffle is bounded by tasks x counters instead of the
    number of distinct locations; the summed summaries give the estimates.
    """
    users = _t(spark, data_dir).users()
    top = pf.approx_top_values(users, "location", k, max_error=0.0005)
    return top.select("location", F.col("estimate").cast("double").alias("estimated_count"))


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active members per country and calendar quarter (exact; see ``quarterly_active_members``)."""
    from terrapulse.operators.periods import in_calendar

    t = _t(spark, data_dir)
    est = pf.quarterly_active_members(_activity(t), _user_countries(t))
    return est.where(in_calendar())


_PAIRED_SQL = """
SELECT a.kind, a.author, a.creation_date, um.country
FROM ({activity}) a JOIN ({members}) um ON a.author = um.id
"""

COUNTRY_TOTALS_SQL = f"""
SELECT country,
       COUNT(*) FILTER (WHERE kind = 'question') AS questions,
       COUNT(*) FILTER (WHERE kind = 'answer') AS answers,
       COUNT(*) FILTER (WHERE kind = 'comment') AS comments,
       COUNT(DISTINCT author) AS active_members
FROM ({_PAIRED_SQL.format(activity=ACTIVITY_SQL, members=MAPPED_MEMBERS_SQL)}) GROUP BY country
"""

TOP_CONTRIBUTORS_SQL = f"""
SELECT country, rank, id, activity FROM (
  SELECT country, id, activity,
         CAST(row_number() OVER (PARTITION BY country ORDER BY activity DESC, id) AS INTEGER) AS rank
  FROM (SELECT mc.country, mc.id, COUNT(*) AS activity
        FROM ({ACTIVITY_SQL}) a JOIN (SELECT DISTINCT id, country FROM ({MAPPED_MEMBERS_SQL})) mc ON a.author = mc.id
        GROUP BY mc.country, mc.id)
) WHERE rank <= 10
"""

DROPPED_ACTIVITY_SQL = f"""
SELECT kind, reason, COUNT(*) AS rows FROM (
  SELECT a.kind,
         CASE WHEN a.author IS NULL THEN 'no_author' WHEN s.id IS NULL THEN 'unknown_author'
              WHEN NOT s.mapped THEN 'unmapped_author' ELSE 'mapped' END AS reason
  FROM ({ACTIVITY_SQL}) a
  LEFT JOIN (SELECT u.id, bool_or(m.location IS NOT NULL) AS mapped
             FROM site_users u LEFT JOIN (SELECT DISTINCT location FROM location_mappings) m ON u.location = m.location
             GROUP BY u.id) s ON a.author = s.id
) GROUP BY kind, reason
"""

CALENDAR_LOSSES_SQL = f"""
SELECT kind,
       COUNT(*) FILTER (WHERE creation_date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE creation_date < TIMESTAMP '2008-07-01 00:00:00') AS before_start,
       COUNT(*) FILTER (WHERE creation_date >= TIMESTAMP '2022-01-01 00:00:00') AS after_end,
       COUNT(*) FILTER (WHERE creation_date >= TIMESTAMP '2008-07-01 00:00:00'
                          AND creation_date < TIMESTAMP '2022-01-01 00:00:00') AS inside
FROM ({MAPPED_ACTIVITY_SQL}) GROUP BY kind
"""
