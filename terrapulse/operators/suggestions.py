"""Countries suggested for locations that the curated mapping table lacks.

Place names of one country share stems and endings, and many locations name the country
after the place. A multinomial naive Bayes model over runs of three to five characters picks
that up from the mapping table. The model is small (one weight for each country and run), so it
travels to the data and scoring needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chosen by cross-validation within the learned rows of a curated table.
LENGTHS = (3, 4, 5)
SMOOTHING = 0.03
# The most frequent runs count; this bounds the model at 2 to the power 16 weights a country.
MOST_RUNS = 1 << 16


def character_runs(location: Column | str) -> Column:
    """Distinct runs of three to five characters of the lower-cased words, which single spaces part and surround."""
    words = F.btrim(F.regexp_replace(F.lower(location), r"[^\p{L}\p{M}\p{N}]+", " "))
    spaced = F.concat(F.lit(" "), words, F.lit(" "))
    runs = [F.regexp_extract_all(spaced, F.lit(f"(?=(.{{{n}}}))"), F.lit(1)) for n in LENGTHS]
    return F.array_distinct(F.concat(*runs))


def learn_countries(mappings: DataFrame) -> PipelineModel:
    """A model of ``country`` by ``location``; every row counts, also where a location has several countries."""
    steps = [
        StringIndexer(inputCol="country", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="runs", outputCol="features", vocabSize=MOST_RUNS, binary=True),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    rows = mappings.select("country", character_runs("location").alias("runs"))
    fitted = Pipeline(stages=steps).fit(rows)
    names = IndexToString(inputCol="prediction", outputCol="country", labels=fitted.stages[0].labels)
    return PipelineModel([*fitted.stages[1:], names])


def suggest(locations: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds the likeliest ``country`` and its probability as ``confidence``.

    A location without any known run gets the country that the table names most often.
    """
    scored = model.transform(locations.withColumn("runs", character_runs("location")))
    return scored.select(*locations.columns, "country", F.array_max(vector_to_array("probability")).alias("confidence"))


def open_locations(users: DataFrame, mappings: DataFrame, held_out: Column) -> DataFrame:
    """Distinct ``location``, ``held_out`` and ``users_count`` of mapped locations held out and of member locations that the mapping lacks."""
    counts = users.where("location is not null").groupBy("location").agg(F.count(F.lit(1)).alias("users_count"))
    mapped = mappings.select("location").distinct().withColumn("mapped", F.lit(True))
    both = counts.join(mapped, "location", "full").where(F.col("mapped").isNull() | held_out)
    return both.select("location", F.col("mapped").isNotNull().alias("held_out"), F.coalesce("users_count", F.lit(0)).cast("bigint").alias("users_count"))


def accuracy(suggested: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row: ``held_out`` locations, how many are ``right`` (the mapping gives them that country), and their ``share``."""
    given = mappings.select("location", "country").distinct().withColumn("right", F.lit(1))
    judged = suggested.where("held_out").join(given, ["location", "country"], "left")
    return judged.agg(F.count(F.lit(1)).alias("held_out"), F.count("right").alias("right"), (F.count("right") / F.count(F.lit(1))).alias("share"))
