"""Jobs on what drives a country's growth: answers, topics and members who stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapulse.operators import activity as act
from terrapulse.operators import community
from terrapulse.plans.inputs import SiteTables
from terrapulse.plans.reports import ACTIVITY_SQL, MAPPED_MEMBERS_SQL

MEMBER_COUNTRIES_SQL = f"SELECT DISTINCT id, country FROM ({MAPPED_MEMBERS_SQL})"

FIRST_ANSWER_TIMES_SQL = f"""
SELECT country, CAST(year(asked) AS INTEGER) AS year, CAST(quarter(asked) AS INTEGER) AS quarter,
       COUNT(*) AS questions, COUNT(answered) AS answered, median(epoch_us(answered) - epoch_us(asked)) / 3.6e9 AS median_hours
FROM (SELECT q.id, any_value(q.creation_date) AS asked, any_value(q.owner_user_id) AS owner,
             min(a.creation_date) FILTER (a.creation_date >= q.creation_date) AS answered
      FROM site_posts q LEFT JOIN site_posts a ON a.post_type_id = 2 AND a.parent_id = q.id
      WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL GROUP BY q.id)
JOIN ({MEMBER_COUNTRIES_SQL}) m ON m.id = owner GROUP BY ALL
"""

TAG_GROWTH_SQL = f"""
WITH asked AS (
  SELECT DISTINCT p.id, country, year(creation_date) * 4 + quarter(creation_date) - 8035 AS x,
         unnest(list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1))) AS tag
  FROM site_posts p JOIN ({MEMBER_COUNTRIES_SQL}) m ON m.id = owner_user_id
  WHERE post_type_id = 1 AND creation_date >= TIMESTAMP '2008-07-01' AND creation_date < TIMESTAMP '2022-01-01'
), series AS (
  SELECT country, tag, s.x, COUNT(id) AS n
  FROM (SELECT DISTINCT country, tag FROM asked) CROSS JOIN range(54) s(x) LEFT JOIN asked USING (country, tag, x) GROUP BY ALL
), fits AS (SELECT country, tag, regr_slope(n, x) AS slope, CAST(SUM(n) AS BIGINT) AS questions FROM series GROUP BY ALL)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY round(slope, 9) DESC, tag) AS INTEGER) AS rank, tag, slope, questions
FROM fits QUALIFY rank <= 10
"""

CONTRIBUTOR_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT m.id, country, year(creation_date) AS y FROM ({ACTIVITY_SQL}) JOIN ({MEMBER_COUNTRIES_SQL}) m ON m.id = author
  WHERE creation_date >= TIMESTAMP '2008-07-01' AND creation_date < TIMESTAMP '2022-01-01'
), cohorts AS (SELECT id, country, min(y) AS cohort_year FROM active GROUP BY ALL),
sizes AS (SELECT country, cohort_year, COUNT(*) AS members FROM cohorts GROUP BY ALL)
SELECT *, active_members / cohort_members AS retention FROM (
SELECT s.country, CAST(s.cohort_year AS INTEGER) AS cohort_year, CAST(l AS INTEGER) AS years_later, members AS cohort_members,
       COUNT(a.id) AS active_members
FROM sizes s JOIN range(14) r(l) ON s.cohort_year + l <= 2021
LEFT JOIN cohorts c ON c.country = s.country AND c.cohort_year = s.cohort_year
LEFT JOIN active a ON a.id = c.id AND a.country = c.country AND a.y = c.cohort_year + l GROUP BY ALL)
"""

ANSWER_FLOWS_SQL = f"""
SELECT *, answers / SUM(answers) OVER (PARTITION BY question_country) AS share FROM (
SELECT q.country AS question_country, a.country AS answer_country, COUNT(*) AS answers
FROM (SELECT DISTINCT id, parent_id, owner_user_id FROM site_posts WHERE post_type_id = 2) answer
JOIN (SELECT DISTINCT id, owner_user_id FROM site_posts WHERE post_type_id = 1) question ON question.id = answer.parent_id
JOIN ({MEMBER_COUNTRIES_SQL}) q ON q.id = question.owner_user_id
JOIN ({MEMBER_COUNTRIES_SQL}) a ON a.id = answer.owner_user_id GROUP BY ALL)
"""

GROWTH_DRIVERS_SQL = f"""
WITH yearly AS (
  SELECT m.id, country, year(creation_date) AS y, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM ({ACTIVITY_SQL})) JOIN ({MEMBER_COUNTRIES_SQL}) m ON m.id = author
  WHERE creation_date >= TIMESTAMP '2008-07-01' AND creation_date < TIMESTAMP '2022-01-01' GROUP BY ALL
), began AS (SELECT id, min(y) AS first FROM yearly GROUP BY id),
pairs AS (
  SELECT country, id, y, SUM(now) AS now, SUM(last) AS last
  FROM (SELECT country, id, y, n AS now, 0 AS last FROM yearly UNION ALL SELECT country, id, y + 1, 0, n FROM yearly)
  WHERE y BETWEEN 2010 AND 2021 GROUP BY ALL
)
SELECT country, CAST(y AS INTEGER) AS year, CAST(SUM(now) AS BIGINT) AS activity, CAST(SUM(now - last) AS BIGINT) AS change,
       CAST(SUM(CASE WHEN first = y THEN now ELSE 0 END) AS BIGINT) AS newcomers,
       CAST(SUM(CASE WHEN first < y AND last = 0 THEN now ELSE 0 END) AS BIGINT) AS returned,
       CAST(SUM(CASE WHEN now = 0 THEN -last ELSE 0 END) AS BIGINT) AS lost,
       CAST(SUM(CASE WHEN now > 0 AND last > 0 THEN now - last ELSE 0 END) AS BIGINT) AS lasting
FROM pairs JOIN began USING (id) GROUP BY ALL
"""


def _members(t: SiteTables) -> DataFrame:
    return act.map_users(t.users(), t.mappings())


def _posts(t: SiteTables, *more: str) -> DataFrame:
    return t.read("site_posts", ["id", "post_type_id", "creation_date", "owner_user_id", *more])


def first_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each country's questions get an answer, and how soon, per quarter."""
    t = SiteTables(spark, data_dir)
    return community.first_answers(_posts(t, "parent_id"), _members(t))


def tag_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten question topics that grow fastest in each country."""
    t = SiteTables(spark, data_dir)
    return community.tag_growth(_posts(t, "tags"), _members(t))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each country's new contributors are active in later years."""
    t = SiteTables(spark, data_dir)
    return community.retention(act.union_activity(t.posts(), t.comments()), _members(t))


def answer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries answer whose questions."""
    t = SiteTables(spark, data_dir)
    return community.answer_flows(_posts(t, "parent_id"), _members(t))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether newcomers, returning, leaving or lasting members change a country's activity from year to year."""
    t = SiteTables(spark, data_dir)
    return community.growth_drivers(act.union_activity(t.posts(), t.comments()), _members(t))
