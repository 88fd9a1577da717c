"""Activity: posts and comments, their authors' countries and quarterly counts.

Members map to countries by an exact match of their raw location text against
the mapping table; activity then takes the countries of its author. Repeated
member or mapping rows multiply joined rows, as an inner join does.

Scale notes. The heaviest tables are posts and comments, and a single author
may write a large share of them. ``activity_counts`` therefore aggregates
activity per (author, kind, quarter) before joining authors to countries: the
partial aggregate runs map-side, a hot author collapses to one row per quarter,
and the join only sees aggregated rows. Row-level joins (``map_posts`` and
friends) rely on adaptive execution, which splits skewed join partitions and
turns a join into a broadcast when the runtime size of one side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions.columns import with_quarter

KINDS = ("question", "answer", "comment")
POST_KINDS = {1: "question", 2: "answer"}


def classify_posts(posts: DataFrame) -> DataFrame:
    """Questions (type 1) and answers (type 2) tagged by ``kind``; other types drop.

    Gives (id, kind, creation_date, owner_user_id); NULL dates and owners stay.
    """
    kind = F.when(F.col("post_type_id") == 1, F.lit("question")).when(F.col("post_type_id") == 2, F.lit("answer"))
    return posts.where(F.col("post_type_id").isin(1, 2)).select(
        "id", kind.alias("kind"), "creation_date", "owner_user_id"
    )


def comment_activity(comments: DataFrame) -> DataFrame:
    """Comments as activity rows of kind ``comment``, the author in ``owner_user_id``."""
    return comments.select(
        "id", F.lit("comment").alias("kind"), "creation_date", F.col("user_id").alias("owner_user_id")
    )


def union_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Bag union of questions, answers and comments, tagged by kind."""
    return classify_posts(posts).unionByName(comment_activity(comments))


def map_users(users: DataFrame, mappings: DataFrame) -> DataFrame:
    """Member ids with the country of their exact raw location; (id, country).

    Case-sensitive and untrimmed. NULL and unmapped locations drop out. The
    NULL filter is explicit so it reaches the scan.
    """
    located = users.select("id", "location").where(F.col("location").isNotNull())
    return located.join(mappings.select("location", "country"), "location").select("id", "country")


def _by_owner(user_countries: DataFrame) -> DataFrame:
    return user_countries.select(F.col("id").alias("owner_user_id"), "country")


def map_posts(posts: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Posts of every type with their author's country."""
    authored = posts.select("id", "post_type_id", "creation_date", "owner_user_id").where(
        F.col("owner_user_id").isNotNull()
    )
    return authored.join(_by_owner(user_countries), "owner_user_id").select(
        "id", "post_type_id", "creation_date", "country"
    )


def map_comments(comments: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Comments with their author's country; (id, creation_date, country)."""
    authored = comments.select("id", "creation_date", F.col("user_id").alias("owner_user_id")).where(
        F.col("owner_user_id").isNotNull()
    )
    return authored.join(_by_owner(user_countries), "owner_user_id").select("id", "creation_date", "country")


def with_countries(activity: DataFrame, user_countries: DataFrame) -> DataFrame:
    """All columns of ``activity`` and its author's ``country``; rows without a mapped author drop."""
    authored = activity.where(F.col("owner_user_id").isNotNull())
    return authored.join(_by_owner(user_countries), "owner_user_id")


def map_activity(activity: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Tagged activity joined to author countries in one pass: (kind, id, creation_date, country)."""
    return with_countries(activity, user_countries).select("kind", "id", "creation_date", "country")


def quarterly_counts(mapped: DataFrame, keys: list[str] | None = None, name: str = "count") -> DataFrame:
    """Rows per (keys, year, quarter); empty quarters are absent, a NULL date is a NULL quarter."""
    keys = keys or ["country"]
    return with_quarter(mapped).groupBy(*keys, "year", "quarter").agg(F.count(F.lit(1)).alias(name))


def activity_counts(activity: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Paired activity rows per (kind, country, year, quarter), sparse.

    Equal to counting ``map_activity`` rows, but aggregates per author first:
    count(pairs) = sum over an author's mapped rows of the author's count.
    """
    per_author = (
        with_quarter(activity.where(F.col("owner_user_id").isNotNull()))
        .groupBy("owner_user_id", "kind", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paired = per_author.join(_by_owner(user_countries), "owner_user_id")
    return paired.groupBy("kind", "country", "year", "quarter").agg(F.sum("n").cast("bigint").alias("count"))


def sparse_report(users: DataFrame, posts: DataFrame, comments: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sparse quarterly report: (kind, country, year, quarter, count), non-empty cells only."""
    return activity_counts(union_activity(posts, comments), map_users(users, mappings))


def report_countries(mappings: DataFrame) -> DataFrame:
    """Distinct countries named by the mapping table: the dense report's country dimension."""
    return mappings.select("country").distinct()


def dense_report(users: DataFrame, posts: DataFrame, comments: DataFrame, mappings: DataFrame,
                 start=None, end=None) -> DataFrame:
    """Zero-filled (kind, country, year, quarter, count) over the calendar.

    Countries come from the mapping table; activity with a NULL date or
    outside the calendar is not counted.
    """
    from terrapulse.operators.periods import CALENDAR_END, CALENDAR_START, in_calendar, report_grid, zero_fill

    start = start or CALENDAR_START
    end = end or CALENDAR_END
    inside = sparse_report(users, posts, comments, mappings).where(in_calendar(start, end))
    grid = report_grid(report_countries(mappings), list(KINDS), start=start, end=end)
    return zero_fill(inside, grid, ["kind", "country", "year", "quarter"], "count")
