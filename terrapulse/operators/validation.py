"""Raw dump records: layout checks, typing, quarantine and strict-mode failures.

Records are split on U+0001 keeping trailing empty fields. Each layout has a
minimum width; ids must be an optional sign then ASCII digits within 64 bits.
Lenient jobs drop or quarantine what they cannot read; strict mode fails the
run when any violation exists (``fail_if_any``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.functions.columns import parse_strict_timestamp, parse_timestamp, strict_int, strict_long
from terrapulse.sources.records import MIN_FIELDS, field, min_width, split_records

# Field positions of the raw layouts.
USER_ID, USER_CREATED, USER_NAME, USER_LOCATION = 0, 2, 3, 6
POST_ID, POST_TYPE, POST_CREATED, POST_OWNER = 0, 1, 4, 8
COMMENT_ID, COMMENT_CREATED, COMMENT_USER, COMMENT_TEXT = 0, 3, 5, 6
SYSTEM_USER = -1


def fail_if_any(df: DataFrame, what: str) -> DataFrame:
    """``df`` unchanged, but evaluating it fails when it has any row.

    The check sits in a filter so the optimizer cannot prune it.
    """
    return df.where(F.raise_error(F.concat(F.lit(f"{what}: "), F.to_json(F.struct(*df.columns)))).isNull())


def assert_empty(df: DataFrame, what: str) -> None:
    """Runs ``fail_if_any`` as a job of its own (strict mode)."""
    fail_if_any(df, what).count()


def split_dump(dump: DataFrame) -> DataFrame:
    """Dump rows with ``fields``, ``width`` and the source's ``required`` width."""
    return split_records(dump).withColumn("required", min_width("source"))


def _source(dump: DataFrame, name: str) -> DataFrame:
    return split_dump(dump.where(F.col("source") == name))


def _wide_enough() -> Column:
    return F.col("width") >= F.col("required")


def width_violations(dump: DataFrame) -> DataFrame:
    """Distinct (source, record) below their layout's minimum width, with occurrences."""
    short = split_dump(dump).where(F.col("width") < F.col("required"))
    return short.groupBy("source", "record").agg(
        F.first("width").cast("int").alias("fields"), F.first("required").cast("int").alias("required"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def bad_id_records(dump: DataFrame) -> DataFrame:
    """Member records with an unusable id and post records with an unusable owner."""
    s = split_dump(dump.where(F.col("source").isin("users", "posts")))
    pos = F.when(F.col("source") == "users", F.lit(USER_ID)).otherwise(F.lit(POST_OWNER))
    value = F.when(F.col("source") == "users", field(USER_ID)).otherwise(field(POST_OWNER))
    bad = s.where(_wide_enough()).withColumn("field", pos.cast("int")).withColumn("value", value)
    bad = bad.where(strict_long("value").isNull())
    return bad.groupBy("source", "record", "field", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def comment_owner_status(comments: DataFrame) -> Column:
    """'empty', 'excluded' (exactly -1), 'kept' or 'invalid' for a comment's user field."""
    user = field(COMMENT_USER)
    parsed = strict_long(user)
    return (
        F.when(user == "", F.lit("empty"))
        .when(user == str(SYSTEM_USER), F.lit("excluded"))
        .when(parsed.isNotNull() & (parsed != SYSTEM_USER), F.lit("kept"))
        .otherwise(F.lit("invalid"))
    )


def comment_owner_counts(dump: DataFrame) -> DataFrame:
    """Comment records (at least 6 fields) per author-field status."""
    c = _source(dump, "comments").where(_wide_enough())
    return c.groupBy(comment_owner_status(c).alias("status")).agg(F.count(F.lit(1)).alias("records"))


def record_timestamps(dump: DataFrame) -> DataFrame:
    """Typed creation dates of post and comment records, flagged when the strict layout rejects them."""
    s = split_dump(dump.where(F.col("source").isin("posts", "comments"))).where(_wide_enough())
    date = F.when(F.col("source") == "posts", field(POST_CREATED)).otherwise(field(COMMENT_CREATED))
    typed = s.select("source", field(0).alias("id_text"), date.alias("date_text"))
    return typed.select(
        "*", parse_timestamp("date_text").alias("parsed"),
        parse_strict_timestamp("date_text").isNotNull().alias("strict_valid"),
    )


def _quarantine(rows: DataFrame, reason: Column) -> DataFrame:
    return rows.select("source", "record", reason.alias("reason"))


def typed_users(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed members, quarantine) from ``users`` records.

    Typed: (id, display_name, creation_date, location); location is field 6
    verbatim except that ``\\N`` is NULL.
    """
    s = _source(dump, "users")
    uid = strict_long(field(USER_ID))
    reason = F.when(~_wide_enough(), F.lit("short_record")).when(uid.isNull(), F.lit("bad_id"))
    loc = field(USER_LOCATION)
    good = s.where(reason.isNull()).select(
        uid.alias("id"), field(USER_NAME).alias("display_name"),
        parse_timestamp(field(USER_CREATED)).alias("creation_date"),
        F.when(loc != "\\N", loc).alias("location"),
    )
    return good, _quarantine(s.where(reason.isNotNull()), reason)


def typed_posts(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed posts, quarantine) from ``posts`` records: (id, post_type_id, creation_date, owner_user_id)."""
    s = _source(dump, "posts")
    pid = strict_long(field(POST_ID))
    reason = F.when(~_wide_enough(), F.lit("short_record")).when(pid.isNull(), F.lit("bad_id"))
    good = s.where(reason.isNull()).select(
        pid.alias("id"), strict_int(field(POST_TYPE)).alias("post_type_id"),
        parse_timestamp(field(POST_CREATED)).alias("creation_date"),
        strict_long(field(POST_OWNER)).alias("owner_user_id"),
    )
    return good, _quarantine(s.where(reason.isNotNull()), reason)


def typed_comments(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed comments, quarantine) from ``comments`` records: (id, creation_date, user_id, text)."""
    s = _source(dump, "comments")
    cid = strict_long(field(COMMENT_ID))
    reason = F.when(~_wide_enough(), F.lit("short_record")).when(cid.isNull(), F.lit("bad_id"))
    good = s.where(reason.isNull()).select(
        cid.alias("id"), parse_timestamp(field(COMMENT_CREATED)).alias("creation_date"),
        strict_long(field(COMMENT_USER)).alias("user_id"),
        F.when(F.col("width") > COMMENT_TEXT, field(COMMENT_TEXT)).alias("text"),
    )
    return good, _quarantine(s.where(reason.isNotNull()), reason)


def read_dump(dump: DataFrame) -> DataFrame:
    """What the activity report needs of each record, so that a stored copy spares later steps the parsing.

    ``kind`` is ``member``, ``question``, ``answer`` or ``comment``; other posts and comments by the
    system user (-1) are left out. ``member`` is the member's or author's id, ``location`` a
    member's location and ``date_text`` an activity's date, both verbatim; ``creation_date`` is NULL
    unless that date is exactly ``yyyy-MM-ddTHH:mm:ss.SSS``. A record with too few fields or an unusable id or
    author has a ``reason``. Only records that may end in quarantine keep their ``record`` text.
    """
    s = split_dump(dump.where(F.col("source").isin(list(MIN_FIELDS))))
    is_member, is_post = F.col("source") == "users", F.col("source") == "posts"
    member = strict_long(F.when(is_member, field(USER_ID)).when(is_post, field(POST_OWNER)).otherwise(field(COMMENT_USER)))
    reason = (
        F.when(~_wide_enough(), F.lit("short_record"))
        .when(strict_long(field(0)).isNull(), F.lit("bad_id"))
        .when(member.isNull(), F.lit("bad_owner"))
    )
    kind = (
        F.when(is_member, F.lit("member"))
        .when(is_post & (field(POST_TYPE) == "1"), F.lit("question"))
        .when(is_post & (field(POST_TYPE) == "2"), F.lit("answer"))
        .when(~is_post & (member != SYSTEM_USER), F.lit("comment"))
    )
    date = F.when(is_post, field(POST_CREATED)).when(~is_member, field(COMMENT_CREATED))
    rows = s.select(
        "source", "record", reason.alias("reason"), kind.alias("kind"), field(0).alias("id_text"), member.alias("member"),
        F.when(is_member, field(USER_LOCATION)).alias("location"), date.alias("date_text"), parse_strict_timestamp(date).alias("creation_date"),
    ).where("reason is not null or kind is not null")
    suspect = F.col("reason").isNotNull() | ((F.col("kind") != "member") & F.col("creation_date").isNull())
    return rows.withColumn("record", F.when(suspect, F.col("record")))


def dump_members(records: DataFrame) -> DataFrame:
    """Usable members of ``read_dump`` as (id, location)."""
    return records.where("reason is null and kind = 'member'").select(F.col("member").alias("id"), "location")


def dump_activity(records: DataFrame) -> DataFrame:
    """Usable questions, answers and comments of ``read_dump``, the author in ``owner_user_id``."""
    return records.where("reason is null and kind <> 'member'").withColumnRenamed("member", "owner_user_id").drop("reason", "location")


def unusable(records: DataFrame) -> DataFrame:
    """Records of ``read_dump`` that can't be used: (source, record, reason)."""
    return records.where("reason is not null").select("source", "record", "reason")


def duplicate_keys(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys occurring in two or more rows: (key, rows, <value>s distinct count as ``countries``)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(value).alias("countries"))
        .where(F.col("rows") > 1)
    )
