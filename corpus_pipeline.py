"""From raw documents to token ids for training, in stages.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the columns of
``documents``; each works on everything its predecessor kept. ``run`` writes what a stage
returns to the cluster's shared folder and the next one reads it from there, so a lost
executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm import jaccard_join, jobs, personal_data, source_mix, toxicity, trie_bpe
from terrapulse.llm.texts import free_name, store
from terrapulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents scored as toxic. Those without text stay."""
    score = free_name(docs, "toxicity")
    scored = toxicity.score(docs, jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels")), score)
    return scored.where((F.col(score) < 0.5) | F.col("text").isNull()).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    """
    groups = store(jaccard_join.near_duplicates(docs), "groups")
    later = store(groups.where("doc_id <> component_id").select("doc_id").distinct(), "later-documents")
    repeated = store(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    kept = docs.join(later, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return personal_data.redact(docs, personal_data.learn_patterns(docs)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    taken = source_mix.take(docs, source_mix.mix_plan(docs, **jobs.MIX))
    return taken.withColumn("mix_copies", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    return trie_bpe.encode_and_decode(docs, jobs.tokenizer_file(jobs.WORD_BPE), keep=("ids",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
