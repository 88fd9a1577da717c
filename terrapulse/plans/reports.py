"""Country activity reports: mapped members, mapped activity, sparse and dense counts.

Two ways to the same counts:

- ``dense_activity_report`` runs the staged pipeline: every intermediate table
  (mapped members, mapped posts and comments, the country list, zero-filled
  counts, the sorted question and answer reports) is written as escaped TSV,
  and later stages start from the written members, countries and counts.
- The analytical jobs (``sparse_activity_report``, the trend jobs) count with
  ``activity_counts``, which aggregates per author before joining countries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.columns import with_quarter
from terrapulse.operators import activity as act
from terrapulse.operators.periods import in_calendar, report_grid, zero_fill
from terrapulse.plans.inputs import SiteTables
from terrapulse.sources.mapping_file import read_mappings
from terrapulse.sources.records import write_by_kind
from terrapulse.sources.tables import read_catalog_table, run_dir
from terrapulse.sources.tsv import expose_table, read_tsv, write_merged_report, write_report, write_tsv

USERS_MAPPED_SCHEMA = "id bigint, country string"
POSTS_MAPPED_SCHEMA = "id bigint, post_type_id int, creation_date timestamp_ntz, country string"
COMMENTS_MAPPED_SCHEMA = "id bigint, creation_date timestamp_ntz, country string"
COUNTRIES_SCHEMA = "country string"
POST_COUNTS_SCHEMA = "country string, year int, quarter int, post_type_id int, post_count bigint"
COMMENT_COUNTS_SCHEMA = "country string, year int, quarter int, comment_count bigint"
REPORT_SCHEMA = "country string, year int, quarter int, count bigint"

# Reference SQL over the input tables, used by the tests to check the jobs.
MAPPED_MEMBERS_SQL = """
SELECT u.id, m.country
FROM site_users u JOIN location_mappings m ON u.location = m.location
"""

MAPPED_POSTS_SQL = f"""
SELECT p.id, p.post_type_id, p.creation_date, um.country
FROM site_posts p JOIN ({MAPPED_MEMBERS_SQL}) um ON p.owner_user_id = um.id
"""

MAPPED_COMMENTS_SQL = f"""
SELECT c.id, c.creation_date, um.country
FROM site_comments c JOIN ({MAPPED_MEMBERS_SQL}) um ON c.user_id = um.id
"""

CLASSIFIED_POSTS_SQL = """
SELECT id, CASE post_type_id WHEN 1 THEN 'question' ELSE 'answer' END AS kind, creation_date, owner_user_id
FROM site_posts WHERE post_type_id IN (1, 2)
"""

ACTIVITY_SQL = """
SELECT CASE post_type_id WHEN 1 THEN 'question' ELSE 'answer' END AS kind, id, creation_date,
       owner_user_id AS author
FROM site_posts WHERE post_type_id IN (1, 2)
UNION ALL
SELECT 'comment' AS kind, id, creation_date, user_id AS author FROM site_comments
"""

MAPPED_ACTIVITY_SQL = f"""
SELECT a.kind, a.id, a.creation_date, um.country
FROM ({ACTIVITY_SQL}) a JOIN ({MAPPED_MEMBERS_SQL}) um ON a.author = um.id
"""

REPORT_COUNTRIES_SQL = "SELECT DISTINCT country FROM location_mappings"

SPARSE_REPORT_SQL = f"""
SELECT kind, country, CAST(year(creation_date) AS INTEGER) AS year,
       CAST(quarter(creation_date) AS INTEGER) AS quarter, COUNT(*) AS count
FROM ({MAPPED_ACTIVITY_SQL}) GROUP BY ALL
"""

CALENDAR_SQL = """
SELECT CAST(q // 4 AS INTEGER) AS year, CAST(q % 4 + 1 AS INTEGER) AS quarter
FROM range(2008 * 4 + 2, 2021 * 4 + 4) t(q)
"""

DENSE_REPORT_SQL = f"""
SELECT g.kind, g.country, g.year, g.quarter, COALESCE(s.count, 0) AS count
FROM (SELECT k.kind, c.country, q.year, q.quarter
      FROM ({REPORT_COUNTRIES_SQL}) c
      CROSS JOIN ({CALENDAR_SQL}) q
      CROSS JOIN (VALUES ('question'), ('answer'), ('comment')) k(kind)) g
LEFT JOIN ({SPARSE_REPORT_SQL}) s
  ON s.kind = g.kind AND s.country = g.country AND s.year = g.year AND s.quarter = g.quarter
"""

POST_TYPE_COUNTS_DENSE_SQL = f"""
SELECT g.country, g.year, g.quarter, g.post_type_id, COALESCE(s.n, 0) AS post_count
FROM (SELECT c.country, q.year, q.quarter, t.post_type_id
      FROM ({REPORT_COUNTRIES_SQL}) c CROSS JOIN ({CALENDAR_SQL}) q
      CROSS JOIN (VALUES (1), (2)) t(post_type_id)) g
LEFT JOIN (SELECT country, CAST(year(creation_date) AS INTEGER) AS year,
                  CAST(quarter(creation_date) AS INTEGER) AS quarter, post_type_id, COUNT(*) AS n
           FROM ({MAPPED_POSTS_SQL}) GROUP BY ALL) s
  ON s.country = g.country AND s.year = g.year AND s.quarter = g.quarter AND s.post_type_id = g.post_type_id
"""

COMMENT_COUNTS_DENSE_SQL = f"""
SELECT country, year, quarter, count AS comment_count
FROM ({DENSE_REPORT_SQL}) WHERE kind = 'comment'
"""

QUESTION_REPORT_SQL = f"""
SELECT country, year, quarter, count FROM ({DENSE_REPORT_SQL}) WHERE kind = 'question'
"""

ANSWER_REPORT_SQL = f"""
SELECT country, year, quarter, count FROM ({DENSE_REPORT_SQL}) WHERE kind = 'answer'
"""

OBSERVED_QUARTERS_SQL = f"""
SELECT DISTINCT CAST(year(creation_date) AS INTEGER) AS year, CAST(quarter(creation_date) AS INTEGER) AS quarter
FROM ({MAPPED_POSTS_SQL})
"""

ACTIVE_QUARTERS_SQL = f"""
SELECT country, COUNT(*) AS quarters FROM (
  SELECT DISTINCT country, year(creation_date) AS y, quarter(creation_date) AS q FROM ({MAPPED_POSTS_SQL})
) GROUP BY country
"""


def _tables(spark: SparkSession, data_dir: str) -> SiteTables:
    return SiteTables(spark, data_dir)


def _users_mapped_df(t: SiteTables) -> DataFrame:
    return act.map_users(t.users(), t.mappings())


def _store(spark: SparkSession, df: DataFrame, path: str, schema: str, name: str) -> DataFrame:
    """Writes escaped TSV (replacing earlier output) and exposes it as a typed table."""
    write_tsv(df, path)
    return expose_table(spark, path, schema, name)


def users_mapped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Member-to-country table, written as TSV and exposed as table ``users_mapped``."""
    out = run_dir(spark, "users_mapped", out_dir)
    return _store(spark, _users_mapped_df(_tables(spark, data_dir)), f"{out}/users_mapped", USERS_MAPPED_SCHEMA, "users_mapped")


def posts_mapped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts of every type with their author's country, written and exposed as ``posts_mapped``."""
    t = _tables(spark, data_dir)
    out = run_dir(spark, "posts_mapped", out_dir)
    df = act.map_posts(t.posts(), _users_mapped_df(t))
    return _store(spark, df, f"{out}/posts_mapped", POSTS_MAPPED_SCHEMA, "posts_mapped")


def comments_mapped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments with their author's country, written and exposed as ``comments_mapped``."""
    t = _tables(spark, data_dir)
    out = run_dir(spark, "comments_mapped", out_dir)
    df = act.map_comments(t.comments(), _users_mapped_df(t))
    return _store(spark, df, f"{out}/comments_mapped", COMMENTS_MAPPED_SCHEMA, "comments_mapped")


def classified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answers tagged by kind; other post types drop."""
    return act.classify_posts(_tables(spark, data_dir).posts())


def mapped_activity_by_kind(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three kinds joined to author countries in one pass, one output folder per kind."""
    t = _tables(spark, data_dir)
    out = run_dir(spark, "mapped_activity", out_dir)
    mapped = act.map_activity(act.union_activity(t.posts(), t.comments()), _users_mapped_df(t))
    write_by_kind(mapped, f"{out}/activity")
    return spark.read.parquet(f"{out}/activity").select("kind", "id", "creation_date", "country")


def report_countries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct mapping-table countries, written and exposed as ``countries``."""
    out = run_dir(spark, "countries", out_dir)
    df = act.report_countries(_tables(spark, data_dir).mappings())
    return _store(spark, df, f"{out}/countries", COUNTRIES_SCHEMA, "countries")


def _author_quarters(t: SiteTables) -> DataFrame:
    """(country, year, quarter) of mapped posts; each author meets the member table once per quarter."""
    posted = with_quarter(t.posts()).where(F.col("owner_user_id").isNotNull()).select("owner_user_id", "year", "quarter").distinct()
    return posted.join(_users_mapped_df(t).withColumnRenamed("id", "owner_user_id"), "owner_user_id")


def observed_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (year, quarter) with a mapped post of any type, NULL date first, in order."""
    t = _tables(spark, data_dir)
    q = _author_quarters(t).select("year", "quarter").distinct()
    return q.orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first())


def active_quarters_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quarters with a mapped post per country; a NULL date counts as one quarter."""
    t = _tables(spark, data_dir)
    distinct = _author_quarters(t).select("country", "year", "quarter").distinct()
    return distinct.groupBy("country").agg(F.count(F.lit(1)).alias("quarters"))


def dense_post_type_counts(posts: DataFrame, members: DataFrame, countries: DataFrame) -> DataFrame:
    """Zero-filled counts of question (1) and answer (2) posts per country and quarter.

    Counted per author first, so a prolific author adds one row per quarter to
    the join with ``members`` (id, country).
    """
    counts = act.activity_counts(act.classify_posts(posts), members)
    return zero_fill(
        counts.where(in_calendar()).select(
            "country", "year", "quarter",
            F.when(F.col("kind") == "question", 1).otherwise(2).cast("int").alias("post_type_id"),
            F.col("count").alias("post_count"),
        ),
        report_grid(countries, [1, 2], kind_column="post_type_id").withColumn("post_type_id", F.col("post_type_id").cast("int")),
        ["country", "year", "quarter", "post_type_id"],
        "post_count",
    )


def dense_comment_counts(comments: DataFrame, members: DataFrame, countries: DataFrame) -> DataFrame:
    """Zero-filled comment counts per country and quarter, counted per author first."""
    counts = act.activity_counts(act.comment_activity(comments), members)
    return zero_fill(
        counts.where(in_calendar()).select("country", "year", "quarter", F.col("count").alias("comment_count")),
        report_grid(countries),
        ["country", "year", "quarter"],
        "comment_count",
    )


def post_type_counts_dense(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled post counts per country, quarter and post type 1 or 2; written and exposed."""
    t = _tables(spark, data_dir)
    out = run_dir(spark, "post_type_counts", out_dir)
    dense = dense_post_type_counts(t.posts(), _users_mapped_df(t), act.report_countries(t.mappings()))
    return _store(spark, dense, f"{out}/post_type_counts", POST_COUNTS_SCHEMA, "post_type_counts")


def comment_counts_dense(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled comment counts per country and quarter; written and exposed."""
    t = _tables(spark, data_dir)
    out = run_dir(spark, "comment_counts", out_dir)
    dense = dense_comment_counts(t.comments(), _users_mapped_df(t), act.report_countries(t.mappings()))
    return _store(spark, dense, f"{out}/comment_counts", COMMENT_COUNTS_SCHEMA, "comment_counts")


def _post_report(spark: SparkSession, data_dir: str, post_type: int, name: str, out_dir: str | None) -> DataFrame:
    t = _tables(spark, data_dir)
    out = run_dir(spark, name, out_dir)
    kind = act.POST_KINDS[post_type]
    posts = act.classify_posts(t.posts()).where(F.col("kind") == kind)
    counts = act.activity_counts(posts, _users_mapped_df(t)).where(in_calendar())
    dense = zero_fill(
        counts.select("country", "year", "quarter", "count"),
        report_grid(act.report_countries(t.mappings())),
        ["country", "year", "quarter"],
        "count",
    )
    path = f"{out}/{name}"
    write_merged_report(dense, path, ["country", "year", "quarter"])
    return read_tsv(spark, path, REPORT_SCHEMA)


def question_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense question counts, written as one sorted TSV file (replacing earlier output)."""
    return _post_report(spark, data_dir, 1, "question_report", out_dir)


def answer_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense answer counts, written as one sorted TSV file (replacing earlier output)."""
    return _post_report(spark, data_dir, 2, "answer_report", out_dir)


def dense_activity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The staged dense report: every intermediate table is written.

    Stages: mapped members; mapped posts (all types) and comments; the country
    list; zero-filled post counts (types 1 and 2) and comment counts; sorted
    question and answer reports. Later stages read the written members,
    countries and counts. The counts come from the activity tables' narrow
    columns aggregated per author, not from re-parsing the written row-level
    tables, which are the largest outputs. The result stacks the three kinds.
    """
    t = _tables(spark, data_dir)
    out = run_dir(spark, "dense_report", out_dir)
    um = _store(spark, _users_mapped_df(t), f"{out}/users_mapped", USERS_MAPPED_SCHEMA, "users_mapped")
    _store(spark, act.map_posts(t.posts(), um), f"{out}/posts_mapped", POSTS_MAPPED_SCHEMA, "posts_mapped")
    _store(spark, act.map_comments(t.comments(), um), f"{out}/comments_mapped", COMMENTS_MAPPED_SCHEMA, "comments_mapped")
    countries = _store(spark, act.report_countries(t.mappings()), f"{out}/countries", COUNTRIES_SCHEMA, "countries")
    ptc = _store(spark, dense_post_type_counts(t.posts(), um, countries), f"{out}/post_type_counts", POST_COUNTS_SCHEMA, "post_type_counts")
    ccd = _store(spark, dense_comment_counts(t.comments(), um, countries), f"{out}/comment_counts", COMMENT_COUNTS_SCHEMA, "comment_counts")
    order = ["country", "year", "quarter"]
    for post_type, name in ((1, "question_report"), (2, "answer_report")):
        sliced = ptc.where(F.col("post_type_id") == post_type).select(*order, F.col("post_count").alias("count"))
        write_merged_report(sliced, f"{out}/{name}", order)
    questions = read_tsv(spark, f"{out}/question_report", REPORT_SCHEMA).select(F.lit("question").alias("kind"), "*")
    answers = read_tsv(spark, f"{out}/answer_report", REPORT_SCHEMA).select(F.lit("answer").alias("kind"), "*")
    comments = ccd.select(F.lit("comment").alias("kind"), *order, F.col("comment_count").alias("count"))
    return questions.unionByName(answers).unionByName(comments)


def save_by_kind(sparse: DataFrame, out: str) -> DataFrame:
    """Saves a sparse report as one sorted TSV file per kind and returns it as read back.

    Files are ordered by country, year, quarter with NULLs first; an existing
    output path fails the job rather than being overwritten.
    """
    sparse = sparse.cache()
    try:
        parts = []
        for kind in act.KINDS:
            path = f"{out}/{kind}"
            write_report(sparse.where(F.col("kind") == kind).drop("kind"), path, ["country", "year", "quarter"])
            parts.append(read_tsv(sparse.sparkSession, path, REPORT_SCHEMA).select(F.lit(kind).alias("kind"), "*"))
    finally:
        sparse.unpersist()
    return reduce(DataFrame.unionByName, parts)


def sparse_activity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sparse counts per kind, each kind saved as one sorted TSV file."""
    t = _tables(spark, data_dir)
    return save_by_kind(act.sparse_report(t.users(), t.posts(), t.comments(), t.mappings()), run_dir(spark, "sparse_report", out_dir))


def report_from_catalog(spark: SparkSession, namespace: str, mapping_file: str, out_dir: str | None = None) -> DataFrame:
    """The sparse report on catalog tables: ``users``, ``posts`` and ``comments`` of ``namespace``, and a mapping file.

    Columns are Id and Location; Id, PostTypeId, CreationDate and OwnerUserId; Id, CreationDate and UserId, in any
    letter case and order, among any others.
    """
    def table(name: str, **columns: str) -> DataFrame:
        df = read_catalog_table(spark, f"{namespace}.{name}")
        own = {c.lower(): c for c in df.columns}
        return df.select(*[df[own[c.lower()]].alias(alias) for alias, c in columns.items()])

    users = table("users", id="Id", location="Location")
    posts = table("posts", id="Id", post_type_id="PostTypeId", creation_date="CreationDate", owner_user_id="OwnerUserId")
    comments = table("comments", id="Id", creation_date="CreationDate", user_id="UserId")
    report = act.sparse_report(users, posts, comments, read_mappings(spark, mapping_file))
    return save_by_kind(report, run_dir(spark, "catalog_report", out_dir))
