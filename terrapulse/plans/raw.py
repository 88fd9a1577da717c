"""Jobs over the raw U+0001 dump of a sibling site: checks, typed tables and the report.

The lenient report quarantines what it cannot read and counts the rest; the
strict validation lists every condition under which a strict run fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.columns import parse_strict_timestamp
from terrapulse.operators import activity as act
from terrapulse.operators import validation as v
from terrapulse.plans.inputs import SiteTables
from terrapulse.sources.mapping_file import read_mappings
from terrapulse.sources.records import MIN_FIELDS, read_record_file, typed_by_position, write_by_kind, write_record_file
from terrapulse.sources.tables import cut_lineage, run_dir
from terrapulse.sources.tsv import write_tsv

KINDS = ("question", "answer", "comment")

# Reference SQL for the checks that DuckDB can state (string_split keeps empty fields).
_DUMP_SPLIT_SQL = """
SELECT source, record, string_split(record, chr(1)) AS f, len(string_split(record, chr(1))) AS width,
       CASE source WHEN 'users' THEN 14 WHEN 'posts' THEN 21 WHEN 'comments' THEN 6 END AS required
FROM dump_records
"""

RECORD_WIDTH_VIOLATIONS_SQL = f"""
SELECT source, record, CAST(any_value(width) AS INTEGER) AS fields, CAST(any_value(required) AS INTEGER) AS required,
       COUNT(*) AS occurrences
FROM ({_DUMP_SPLIT_SQL}) WHERE width < required GROUP BY source, record
"""

_USABLE_ID = "(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"

BAD_ID_RECORDS_SQL = f"""
SELECT source, record, CAST(fld AS INTEGER) AS field, value, COUNT(*) AS occurrences FROM (
  SELECT source, record, CASE source WHEN 'users' THEN 0 ELSE 8 END AS fld,
         CASE source WHEN 'users' THEN f[1] ELSE f[9] END AS value
  FROM ({_DUMP_SPLIT_SQL}) WHERE source IN ('users', 'posts') AND width >= required
) WHERE NOT {_USABLE_ID.format('value')} GROUP BY ALL
"""

COMMENT_OWNER_CLEANING_SQL = f"""
SELECT status, COUNT(*) AS records FROM (
  SELECT CASE WHEN f[6] = '' THEN 'empty' WHEN f[6] = '-1' THEN 'excluded'
              WHEN {_USABLE_ID.format('f[6]')} THEN 'kept' ELSE 'invalid' END AS status
  FROM ({_DUMP_SPLIT_SQL}) WHERE source = 'comments' AND width >= required
) GROUP BY status
"""


# Lenient dates: yyyy-MM-dd, 'T' or a space, HH:mm:ss and an optional fraction of 1 to 6 digits.
_LENIENT_TS = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    "([.][0-9]{{1,6}})?') THEN TRY_CAST(replace({0}, 'T', ' ') AS TIMESTAMP) END"
)

RECORD_TIMESTAMP_PARSING_SQL = f"""
SELECT source, f[1] AS id_text, d AS date_text, {_LENIENT_TS.format('d')} AS parsed,
       COALESCE(regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
                AND {_LENIENT_TS.format('d')} IS NOT NULL, false) AS strict_valid
FROM (SELECT *, CASE source WHEN 'posts' THEN f[5] ELSE f[4] END AS d
      FROM ({_DUMP_SPLIT_SQL}) WHERE source IN ('posts', 'comments') AND width >= required)
"""

_USABLE_DUMP_SQL = f"SELECT * FROM ({_DUMP_SPLIT_SQL}) WHERE width >= required AND {_USABLE_ID.format('f[1]')}"

DUMP_USERS_TYPED_SQL = f"""
SELECT CAST(f[1] AS BIGINT) AS id, f[4] AS display_name, {_LENIENT_TS.format('f[3]')} AS creation_date,
       CASE WHEN f[7] = '\\N' THEN NULL ELSE f[7] END AS location
FROM ({_USABLE_DUMP_SQL}) WHERE source = 'users'
"""

DUMP_POSTS_TYPED_SQL = f"""
SELECT CAST(f[1] AS BIGINT) AS id,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS post_type_id,
       {_LENIENT_TS.format('f[5]')} AS creation_date,
       CASE WHEN {_USABLE_ID.format('f[9]')} THEN CAST(f[9] AS BIGINT) END AS owner_user_id
FROM ({_USABLE_DUMP_SQL}) WHERE source = 'posts'
"""

DUMP_COMMENTS_TYPED_SQL = f"""
SELECT CAST(f[1] AS BIGINT) AS id, {_LENIENT_TS.format('f[4]')} AS creation_date,
       CASE WHEN {_USABLE_ID.format('f[6]')} THEN CAST(f[6] AS BIGINT) END AS user_id,
       CASE WHEN width > 6 THEN f[7] END AS text
FROM ({_USABLE_DUMP_SQL}) WHERE source = 'comments'
"""


_STRICT_TS = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')"
    " THEN TRY_CAST(replace({0}, 'T', ' ') AS TIMESTAMP) END"
)

_DUMP_MAPPED_MEMBERS_SQL = f"""
SELECT CAST(u.f[1] AS BIGINT) AS id, m.country
FROM ({_USABLE_DUMP_SQL}) u JOIN location_mappings m ON u.f[7] = m.location
WHERE u.source = 'users'
"""

_DUMP_ACTIVITY_SQL = f"""
SELECT source, record, CASE f[2] WHEN '1' THEN 'question' ELSE 'answer' END AS kind,
       CAST(f[9] AS BIGINT) AS owner, f[5] AS date_text
FROM ({_USABLE_DUMP_SQL}) WHERE source = 'posts' AND f[2] IN ('1', '2') AND {_USABLE_ID.format('f[9]')}
UNION ALL
SELECT source, record, 'comment', CAST(f[6] AS BIGINT), f[4]
FROM ({_USABLE_DUMP_SQL}) WHERE source = 'comments' AND {_USABLE_ID.format('f[6]')} AND CAST(f[6] AS BIGINT) <> -1
"""

DUMP_ACTIVITY_REPORT_SQL = f"""
SELECT kind, country, CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter, COUNT(*) AS count
FROM (SELECT a.kind, m.country, {_STRICT_TS.format('a.date_text')} AS ts
      FROM ({_DUMP_ACTIVITY_SQL}) a JOIN ({_DUMP_MAPPED_MEMBERS_SQL}) m ON a.owner = m.id)
WHERE ts IS NOT NULL GROUP BY ALL
"""

DUMP_STRICT_VALIDATION_SQL = f"""
SELECT source, reason, record, COUNT(*) AS occurrences FROM (
  SELECT source, 'short_record' AS reason, record FROM ({_DUMP_SPLIT_SQL}) WHERE width < required
  UNION ALL
  SELECT source, 'bad_comment_user', record FROM ({_DUMP_SPLIT_SQL})
  WHERE source = 'comments' AND width >= required AND f[6] <> '' AND NOT {_USABLE_ID.format('f[6]')}
  UNION ALL
  SELECT source, 'bad_date', record FROM ({_DUMP_ACTIVITY_SQL})
  WHERE {_STRICT_TS.format('date_text')} IS NULL AND owner IN (SELECT id FROM ({_DUMP_MAPPED_MEMBERS_SQL}))
) GROUP BY ALL
UNION ALL
SELECT 'location_mappings', 'duplicate_mapping_key', location, COUNT(*)
FROM location_mappings GROUP BY location HAVING COUNT(*) > 1
UNION ALL
SELECT 'users', 'duplicate_mapped_user', CAST(id AS VARCHAR), COUNT(*)
FROM ({_DUMP_MAPPED_MEMBERS_SQL}) GROUP BY id HAVING COUNT(*) > 1
"""


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return SiteTables(spark, data_dir).dump()


def record_width_violations(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Raw records with too few fields for their layout; strict mode fails on any."""
    out = v.width_violations(_dump(spark, data_dir))
    return v.fail_if_any(out, "records below their layout width") if strict else out


def bad_id_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records with an unusable id and post records with an unusable owner id."""
    return v.bad_id_records(_dump(spark, data_dir))


def comment_owner_cleaning(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Comment records per author-field status; strict mode fails on any 'invalid'."""
    out = v.comment_owner_counts(_dump(spark, data_dir))
    if strict:
        v.assert_empty(out.where(F.col("status") == "invalid"), "comments with an invalid author")
    return out


def record_timestamp_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed creation dates of post and comment records, with the strict-layout flag."""
    return v.record_timestamps(_dump(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str, which: str, out_dir: str | None) -> DataFrame:
    maker = {"users": v.typed_users, "posts": v.typed_posts, "comments": v.typed_comments}[which]
    good, quarantine = maker(_dump(spark, data_dir))
    out = run_dir(spark, f"dump_{which}", out_dir)
    write_tsv(quarantine, f"{out}/quarantine")
    good.write.mode("overwrite").parquet(f"{out}/{which}")
    return spark.read.parquet(f"{out}/{which}")


def dump_users_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed member table from raw records; unreadable records are quarantined beside it."""
    return _typed(spark, data_dir, "users", out_dir)


def dump_posts_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed post table from raw records; unreadable records are quarantined beside it."""
    return _typed(spark, data_dir, "posts", out_dir)


def dump_comments_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed comment table from raw records; unreadable records are quarantined beside it."""
    return _typed(spark, data_dir, "comments", out_dir)


def _parsed(dump: DataFrame, path: str) -> DataFrame:
    """Parses the dump once and returns the stored result."""
    parsed = v.read_dump(dump)
    parsed.write.parquet(path)
    return dump.sparkSession.read.schema(parsed.schema).parquet(path)


def _bad_dates(paired: DataFrame) -> DataFrame:
    return paired.where(F.col("creation_date").isNull()).select("source", "record", F.lit("bad_date").alias("reason"))


def report_from_records(records: DataFrame, mappings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sparse report, quarantine) from the records that ``validation.read_dump`` gives.

    Every unusable member, post and comment record is quarantined, and every pair of an activity
    with an invalid date and a mapped member. Valid activity is counted per author
    before it meets the members, so only the invalid dates are joined row by row.
    """
    members = act.map_users(v.dump_members(records), mappings)
    activity = v.dump_activity(records)
    report = act.activity_counts(activity.where(F.col("creation_date").isNotNull()), members)
    bad = act.with_countries(activity.where(F.col("creation_date").isNull()), members)
    return report, v.unusable(records).unionByName(_bad_dates(bad))


def dump_activity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sparse quarterly report from raw records; quarantine and per-kind reports are written."""
    t = SiteTables(spark, data_dir)
    out = run_dir(spark, "dump_report", out_dir)
    report, quarantine = report_from_records(_parsed(t.dump(), f"{out}/parsed"), t.mappings())
    write_tsv(quarantine, f"{out}/quarantine")
    report.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").select("kind", "country", "year", "quarter", "count")


def strict_violations(dump: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every condition that fails a strict run: (source, reason, record, occurrences)."""
    s = v.split_dump(dump)
    short = s.where(F.col("width") < F.col("required")).select("source", F.lit("short_record").alias("reason"), "record")
    comments = s.where((F.col("source") == "comments") & (F.col("width") >= F.col("required")))
    user = v.field(v.COMMENT_USER)
    bad_user = comments.where((user != "") & v.strict_long(user).isNull()).select(
        "source", F.lit("bad_comment_user").alias("reason"), "record"
    )
    dup_keys = mappings.groupBy("location").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.lit("location_mappings").alias("source"), F.lit("duplicate_mapping_key").alias("reason"),
        F.col("location").alias("record"), F.col("n").alias("occurrences"),
    )
    members = act.map_users(v.dump_members(v.read_dump(dump)), mappings)
    dup_users = members.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.lit("users").alias("source"), F.lit("duplicate_mapped_user").alias("reason"),
        F.col("id").cast("string").alias("record"), F.col("n").alias("occurrences"),
    )
    # Dates are checked after the join, so only activity of mapped members can fail on them.
    is_post = F.col("source") == "posts"
    wide = s.where(F.col("source").isin("posts", "comments") & (F.col("width") >= F.col("required")))
    owner = F.when(is_post, v.strict_long(v.field(v.POST_OWNER))).otherwise(v.strict_long(v.field(v.COMMENT_USER)))
    counted = F.when(is_post, v.field(v.POST_TYPE).isin("1", "2")).otherwise(owner != v.SYSTEM_USER)
    date = F.when(is_post, v.field(v.POST_CREATED)).otherwise(v.field(v.COMMENT_CREATED))
    activity = wide.where(counted & owner.isNotNull()).select("source", "record", owner.alias("owner"), date.alias("date_text"))
    mapped_ids = members.select(F.col("id").alias("owner")).distinct()
    bad_dates = activity.where(parse_strict_timestamp("date_text").isNull()).join(mapped_ids, "owner", "left_semi").select(
        "source", F.lit("bad_date").alias("reason"), "record"
    )
    per_record = short.unionByName(bad_user).unionByName(bad_dates).groupBy("source", "reason", "record").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return per_record.unionByName(dup_keys).unionByName(dup_users)


def dump_strict_validation(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every condition that makes the strict report run fail; strict mode fails when any exists."""
    t = SiteTables(spark, data_dir)
    out = strict_violations(t.dump(), t.mappings())
    return v.fail_if_any(out, "strict validation") if strict else out


def record_file_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Member-to-country rows written as record files with empty keys and read back by position."""
    t = SiteTables(spark, data_dir)
    out = run_dir(spark, "record_files", out_dir)
    write_record_file(act.map_users(t.users(), t.mappings()), f"{out}/users_mapped")
    records = read_record_file(spark, f"{out}/users_mapped")
    return typed_by_position(records, [("id", "bigint"), ("country", "string")], exact=True, strict=True, empty_text=True)


def store_paired(records: DataFrame, members: DataFrame, path: str) -> DataFrame:
    """Usable activity joined to its authors' countries once, stored in a folder for each kind."""
    paired = act.with_countries(v.dump_activity(records), members)
    write_by_kind(paired, path)
    return records.sparkSession.read.schema(paired.schema).parquet(path)


def write_kind_record_files(paired: DataFrame, path: str) -> None:
    """One folder of (id, date, country) record files for each of questions, answers and comments.

    Id and date are written as they stand in the dump.
    """
    for kind in KINDS:
        write_record_file(paired.where(F.col("kind") == kind).select("id_text", "date_text", "country"), f"{path}/{kind}")


def read_kind_record_files(spark: SparkSession, path: str) -> DataFrame:
    """(kind, id, date, country) from the folders that ``write_kind_record_files`` writes."""
    text = [(name, "string") for name in ("id", "date", "country")]
    parts = [typed_by_position(read_record_file(spark, f"{path}/{k}"), text, empty_text=True).select(F.lit(k).alias("kind"), "*") for k in KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def record_files_by_kind(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw activity with its author's country, as separate record files for each kind."""
    t = SiteTables(spark, data_dir)
    out = run_dir(spark, "record_files_by_kind", out_dir)
    records = _parsed(t.dump(), f"{out}/parsed")
    paired = store_paired(records, act.map_users(v.dump_members(records), t.mappings()), f"{out}/paired")
    write_kind_record_files(paired, f"{out}/activity")
    return read_kind_record_files(spark, f"{out}/activity")


def report_from_record_files(spark: SparkSession, records_dir: str, mapping_file: str, out_dir: str | None = None) -> DataFrame:
    """The sparse report from a dump as delivered: folders ``users``, ``posts`` and ``comments`` of record files.

    Writes mapped members and the activity of each kind as record files, the quarantine,
    and the report of each kind as escaped TSV. Record files are read and joined once; all
    outputs come from the stored result.
    """
    out = run_dir(spark, "record_file_report", out_dir)
    parts = [read_record_file(spark, f"{records_dir}/{s}").select(F.lit(s).alias("source"), "record") for s in MIN_FIELDS]
    records = _parsed(reduce(DataFrame.union, parts), f"{out}/parsed")
    members = act.map_users(v.dump_members(records), read_mappings(spark, mapping_file))
    write_record_file(members, f"{out}/members")
    paired = store_paired(records, members, f"{out}/paired")
    write_kind_record_files(paired, f"{out}/activity")
    write_tsv(v.unusable(records).unionByName(_bad_dates(paired)), f"{out}/quarantine")
    report = act.quarterly_counts(paired.where(F.col("creation_date").isNotNull()), ["kind", "country"])
    report = cut_lineage(report.select("kind", "country", "year", "quarter", "count"))
    for kind in KINDS:
        write_tsv(report.where(F.col("kind") == kind).drop("kind"), f"{out}/report/{kind}")
    return report
