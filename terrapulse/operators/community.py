"""What stands behind a country's growth: how questions fare, who answers whom, which topics grow, who stays.

Posts are told apart by id, so a row delivered twice counts once. A member belongs to each
distinct country that the mapping gives them; every function takes these pairs as ``members``
(``id``, ``country``). Activity is counted per member before it meets their countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions.columns import microseconds_between, quarter_index, with_quarter
from terrapulse.operators.periods import CALENDAR_END, CALENDAR_START, in_calendar, quarter_number
from terrapulse.operators.trends import rank_trends

HOUR = 3_600_000_000


def _posts(posts: DataFrame, kind: int, *columns: str) -> DataFrame:
    return posts.where(F.col("post_type_id") == kind).select("id", *columns).distinct()


def _owned_by(members: DataFrame, owner: str, country: str = "country") -> DataFrame:
    return members.select(F.col("id").alias(owner), F.col("country").alias(country)).distinct()


def exact_median(values: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """``keys`` and ``median`` of a column of whole numbers; the mean of the middle two if their number is even.

    No task gathers a group: values are counted in ranges of ``width``, and only the ranges that hold
    the middle are looked at more closely, each distinct value once. So a task sorts at most
    one group's ranges, or ``width`` values.
    """
    counts = values.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.floor(F.col("v") / width))
    group = Window.partitionBy(*keys)
    parts = counts.groupBy(*keys, "part").agg(F.sum("n").alias("part_n"))
    parts = parts.withColumns({"total": F.sum("part_n").over(group), "passed": F.sum("part_n").over(group.orderBy("part")) - F.col("part_n")})
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    parts = parts.where((F.col("passed") < high) & (F.col("passed") + F.col("part_n") >= low)).drop("part_n")
    found = counts.join(parts, [*keys, "part"])
    last = F.col("passed") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("v"))

    def holds(rank: Column) -> Column:
        return ((F.col("last") >= rank) & (F.col("last") - F.col("n") < rank)).cast("int")

    found = found.withColumn("last", last).withColumn("times", holds(low) + holds(high))
    return found.groupBy(*keys).agg((F.sum(F.col("v") * F.col("times")) / 2).alias("median"))


def first_answers(posts: DataFrame, members: DataFrame) -> DataFrame:
    """Per country and quarter of asking: ``questions``, how many were ``answered``, and ``median_hours`` until the first answer.

    Anyone's answer counts; those without a date or dated before their question don't.
    """
    questions = _posts(posts, 1, "creation_date", "owner_user_id").where("creation_date is not null and owner_user_id is not null")
    answers = posts.where("post_type_id = 2 and creation_date is not null").select("parent_id", F.col("creation_date").alias("answered_on"))
    later = (F.col("parent_id") == F.col("id")) & (F.col("answered_on") >= F.col("creation_date"))
    first = questions.join(answers, later, "left").groupBy("id", "creation_date", "owner_user_id").agg(F.min("answered_on").alias("answered_on"))
    waited = with_quarter(first).select("owner_user_id", "year", "quarter", microseconds_between("creation_date", "answered_on").alias("wait"))
    keys = ["country", "year", "quarter"]
    owned = waited.join(_owned_by(members, "owner_user_id"), "owner_user_id")
    counts = owned.groupBy(*keys).agg(F.count(F.lit(1)).alias("questions"), F.count("wait").alias("answered"))
    medians = exact_median(owned.where("wait is not null"), keys, "wait", HOUR)
    return counts.join(medians, keys, "left").select(*keys, "questions", "answered", (F.col("median") / HOUR).alias("median_hours"))


def tag_growth(posts: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` question tags of each country with the steepest line through their quarterly counts.

    A line over the whole calendar needs only how many questions there are and the sum of their
    quarters' positions, so empty quarters are never made.
    """
    quarters = quarter_number(*CALENDAR_END) - quarter_number(*CALENDAR_START) + 1
    asked = with_quarter(_posts(posts, 1, "creation_date", "owner_user_id", "tags")).where(in_calendar() & F.col("owner_user_id").isNotNull())
    tag = F.explode(F.array_distinct(F.regexp_extract_all("tags", F.lit("<([^<>]+)>"), F.lit(1))))
    x = quarter_index("year", "quarter") - quarter_number(*CALENDAR_START)
    by_member = asked.select("owner_user_id", tag.alias("tag"), x.alias("x")).groupBy("owner_user_id", "tag").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"))
    by_country = by_member.join(_owned_by(members, "owner_user_id"), "owner_user_id").groupBy("country", "tag").agg(F.sum("n").alias("questions"), F.sum("x").alias("x"))
    sum_x, sum_xx = quarters * (quarters - 1) // 2, (quarters - 1) * quarters * (2 * quarters - 1) // 6
    slope = (quarters * F.col("x") - sum_x * F.col("questions")) / float(quarters * sum_xx - sum_x**2)
    top = rank_trends(by_country.withColumn("slope", slope), ["country"], name="tag").where(F.col("rank") <= k)
    return top.select("country", "rank", "tag", "slope", "questions")


def retention(activity: DataFrame, members: DataFrame) -> DataFrame:
    """How many of each country's members who began in one year are active in each later one, to the calendar's end."""
    dated = with_quarter(activity.where(F.col("owner_user_id").isNotNull())).where(in_calendar())
    # At most one entry for each year of the calendar.
    years = dated.groupBy("owner_user_id").agg(F.collect_set("year").alias("years"))
    later = F.explode(F.transform("years", lambda y: y - F.array_min("years"))).alias("years_later")
    years = years.select("owner_user_id", F.array_min("years").alias("cohort_year"), later).join(_owned_by(members, "owner_user_id"), "owner_user_id")
    cohort = ["country", "cohort_year"]
    active = years.groupBy(*cohort, "years_later").agg(F.count(F.lit(1)).alias("active_members"))
    active = active.groupBy(*cohort).agg(F.map_from_entries(F.collect_list(F.struct("years_later", "active_members"))).alias("active"))
    active = active.select(*cohort, "active", F.explode(F.sequence(F.lit(0), CALENDAR_END[0] - F.col("cohort_year"))).alias("years_later"))
    active = active.withColumns({"cohort_members": F.col("active")[0], "active_members": F.coalesce(F.col("active")[F.col("years_later")], F.lit(0).cast("bigint"))})
    return active.select(*cohort, "years_later", "cohort_members", "active_members", (F.col("active_members") / F.col("cohort_members")).alias("retention"))


def answer_flows(posts: DataFrame, members: DataFrame) -> DataFrame:
    """Answers per country of the asker and country of the answerer, and their share of all that the asker's country gets.

    An answer counts for every pair of countries that its two members give.
    """
    questions = _posts(posts, 1, "owner_user_id").where("owner_user_id is not null").toDF("parent_id", "asker")
    answers = _posts(posts, 2, "parent_id", "owner_user_id").where("parent_id is not null and owner_user_id is not null")
    pairs = answers.join(questions, "parent_id").groupBy("asker", "owner_user_id").agg(F.count(F.lit(1)).alias("n"))
    asked = pairs.join(_owned_by(members, "asker", "question_country"), "asker").groupBy("question_country", "owner_user_id").agg(F.sum("n").alias("n"))
    flows = asked.join(_owned_by(members, "owner_user_id", "answer_country"), "owner_user_id").groupBy("question_country", "answer_country").agg(F.sum("n").alias("answers"))
    # A partition holds one row for each country.
    return flows.withColumn("share", F.col("answers") / F.sum("answers").over(Window.partitionBy("question_country")))


def growth_drivers(activity: DataFrame, members: DataFrame, first_year: int = CALENDAR_START[0] + 2) -> DataFrame:
    """Each country's yearly ``activity``, its ``change`` from the year before, and what the change is made of.

    ``newcomers`` began in that year, ``returned`` members paused the year before, ``lost`` ones wrote then
    but not now (negative), and ``lasting`` is how much more those wrote who were active in both. The four add up to ``change``.
    """
    dated = with_quarter(activity.where(F.col("owner_user_id").isNotNull()).distinct()).where(in_calendar())
    yearly = dated.groupBy("owner_user_id", "year").agg(F.count(F.lit(1)).alias("n"))
    # One entry for each year of the calendar.
    counts = yearly.groupBy("owner_user_id").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("counts"), F.min("year").alias("began"))
    touched = F.array_distinct(F.flatten(F.transform(F.map_keys("counts"), lambda y: F.array(y, y + 1))))
    years = counts.select("*", F.explode(F.filter(touched, lambda y: y.between(first_year, CALENDAR_END[0]))).alias("year"))
    zero = F.lit(0).cast("bigint")
    years = years.withColumns({"now": F.coalesce(F.col("counts")[F.col("year")], zero), "last": F.coalesce(F.col("counts")[F.col("year") - 1], zero)})
    now, last, began = F.col("now"), F.col("last"), F.col("began") == F.col("year")
    parts = {
        "activity": now, "change": now - last, "newcomers": F.when(began, now), "returned": F.when(~began & (last == 0), now),
        "lost": F.when(now == 0, -last), "lasting": F.when((now > 0) & (last > 0), now - last),
    }
    years = years.select("owner_user_id", "year", *[F.coalesce(c, zero).alias(n) for n, c in parts.items()])
    return years.join(_owned_by(members, "owner_user_id"), "owner_user_id").groupBy("country", "year").agg(*[F.sum(n).alias(n) for n in parts])
