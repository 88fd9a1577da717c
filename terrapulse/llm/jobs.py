"""Runnable jobs: each reads tables of a folder and returns one operator's result over all rows.

Tokenizer files come from ``tokenizer_dir``, or from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm import divergence, jaccard_join, personal_data, repeated_passages, secret_scan, source_mix, token_store, toxicity, trie_bpe, unigram_counts, vector_tree
from terrapulse.llm.texts import store
from terrapulse.sources.tables import read_table, run_dir

WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
# Ends each stored document.
END_ID = 2
# Sources take these weights in turn; the mix has half as many words again as the corpus, and no source or document counts more than twice.
MIX = {"weights": [3, 1, 2], "share": 1.5, "most": 2.0}
NEIGHBOURS = 20
QUERY_EVERY = 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to a token store and returns place, size and checksum of each as read back."""
    path = run_dir(spark, "token-store")
    token_store.write_store(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE, tokenizer_dir), END_ID, path)
    return token_store.checksums(token_store.read_store(spark, path))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same passage."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, distances to the document's language and whether it is kept."""
    judged = divergence.judge(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "char_distance", "word_distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest id."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    sized = store(source_mix.measure(docs).drop("text"), "mix-sizes")
    taken = source_mix.take(sized, source_mix.mix_plan(sized, **MIX, measured=True), measured=True)
    words = F.col("mix_size") * F.col("mix_copies")
    return taken.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), words.alias("taken"))


def held_out() -> F.Column:
    """A fifth of all documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    seen = ~F.coalesce(held_out(), F.lit(True))
    return toxicity.train(docs.where(seen), labels.where(seen))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a classifier that learnt from part of the labels."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return trie_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE, tokenizer_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    return vector_tree.nearest(read_table(spark, data_dir, "embeddings"), QUERY_EVERY, NEIGHBOURS)


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return personal_data.find(docs, personal_data.learn_patterns(docs))


def unigram_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram_counts.token_counts(read_table(spark, data_dir, "documents"), unigram_counts.zipf_pieces(tokenizer_file(PIECES, tokenizer_dir)))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
