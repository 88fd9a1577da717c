"""Quality rules: basic text statistics, and how far a text strays from its language.

Real prose spends its characters and its commonest words much as other texts in its
language do. Menus, symbol noise, word lists and text in another language don't. For
each document two histograms are compared with the average of its language by
Jensen-Shannon distance (0: alike, 1: nothing in common): characters by class, and
the language's commonest words. Short texts are too noisy to compare and pass.

All of it is column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.texts import store

# The commonest words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "nicht"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "as", "was", "with", "be"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui"],
}
SYMBOLS = "[#*$%&|<>]"
# Texts with fewer words fail the base rules; with fewer than the second number they aren't compared.
LEAST_WORDS = 50
LEAST_COMPARED = 80
# A language needs so many documents for an average.
LEAST_DOCS = 30
# The mean of both distances that still counts as the language's own prose.
MOST_DISTANCE = 0.2

# Words in three-word windows found twice or more, the first included. Each window's hash
# shares a number with its place (its lowest bits), so one sort puts equal windows side by side.
REPEAT_WORDS = """
aggregate(
  array_sort(flatten(transform(array(array_sort(transform(
      sequence(0, n_words - 3),
      i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), length(bin(n_words))) | i))), s ->
    transform(
      filter(s, (v, j) ->
        (j > 0 and shiftright(v, length(bin(n_words))) = shiftright(s[greatest(j - 1, 0)], length(bin(n_words)))) or
        (j < size(s) - 1 and shiftright(v, length(bin(n_words))) = shiftright(s[least(j + 1, size(s) - 1)], length(bin(n_words))))),
      v -> v & (shiftleft(1L, length(bin(n_words))) - 1))))),
  named_struct('total', 0L, 'last', -3L),
  (a, place) -> named_struct('total', a.total + least(3L, place - a.last), 'last', place),
  a -> a.total)
"""


def _shares(counts: list[Column]) -> Column:
    total = sum(counts[1:], counts[0])
    return F.when(total > 0, F.array(*[(c / total) for c in counts]))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the counts below and two histograms (``char_shares``, ``common_shares``).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in repeated three-word windows.
    NULL texts count as empty: all counts are 0 and the histograms NULL.
    """
    text = F.coalesce("text", F.lit(""))
    blank = F.lit(" \t\n\x0b\f\r")
    docs = docs.select("doc_id", "lang", text.alias("text"), F.btrim(text, blank).alias("trimmed"))
    words = F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, blank) != "")
    docs = docs.select("doc_id", "lang", "text", words.alias("words"), lines.alias("lines"), F.regexp_replace("text", r"\p{L}+", "").alias("others"))
    docs = docs.withColumns({"n_words": F.size("words"), "windows": F.expr("if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))")})
    repeats = F.when((F.col("n_words") < 4) | (F.size(F.array_distinct("windows")) == F.size("windows")), F.lit(0)).otherwise(F.expr(REPEAT_WORDS))
    length, letters = F.length("text"), F.length("text") - F.length("others")
    word_chars = F.length(F.array_join("words", ""))
    symbols = F.regexp_count("others", F.lit(SYMBOLS))
    digits = F.regexp_count("others", F.lit("[0-9]"))
    classes = [letters, length - word_chars, digits, symbols, word_chars - letters - digits - symbols]
    shares = F.lit(None)
    for lang, common in COMMON_WORDS.items():
        found = F.filter(F.transform("words", F.lower), lambda w: w.isin(common))
        counts = F.transform(F.array(found), lambda f: F.concat(*[F.array(F.size(F.filter(f, lambda w: w == c))) for c in common], F.array(F.lit(0) - F.size(f))))[0]
        shares = F.when(F.col("lang") == lang, counts) if lang == next(iter(COMMON_WORDS)) else shares.when(F.col("lang") == lang, counts)
    docs = docs.select(
        "doc_id", "lang", F.col("n_words").cast("long"), word_chars.cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), repeats.cast("long").alias("n_repeat_words"),
        _shares(classes).alias("char_shares"), shares.alias("common"),
    )
    # The last bin holds all other words.
    common = F.transform("common", lambda c: F.when(c >= 0, c).otherwise(F.col("n_words") + c) / F.col("n_words"))
    return docs.withColumn("common_shares", F.when(F.col("n_words") > 0, common)).drop("common")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, with logarithms to base 2."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2))


def references(stats: DataFrame) -> DataFrame:
    """Average histograms of each language in ``COMMON_WORDS`` over all its documents long enough to compare."""
    def average(column: str, bins: int) -> Column:
        return F.array(*[F.avg(F.col(column)[i]) for i in range(bins)]).alias(f"{column}_usual")

    bins = len(next(iter(COMMON_WORDS.values()))) + 1
    usual = stats.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= LEAST_COMPARED)).groupBy("lang")
    return usual.agg(F.count("*").alias("docs"), average("char_shares", 5), average("common_shares", bins)).where(F.col("docs") >= LEAST_DOCS).drop("docs")


def judge(docs: DataFrame) -> DataFrame:
    """``text_statistics`` with ``base_failed``, both distances and ``kept``.

    A document fails the base rules with fewer than 50 words or with more than half of its
    words in repeated three-word windows. Others are kept unless the mean of their distances
    is above ``MOST_DISTANCE``. Short documents, other languages, a NULL language and languages with too few
    documents have no distances (NULL) and are kept. Repeated rows are judged alike.
    """
    stats = store(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # At most one row for each language of the list above.
    judged = stats.join(F.broadcast(references(stats)), "lang", "left")
    long_enough = F.col("n_words") >= LEAST_COMPARED
    judged = judged.withColumns({
        "base_failed": failed,
        "char_distance": F.when(long_enough, distance(F.col("char_shares"), F.col("char_shares_usual"))),
        "word_distance": F.when(long_enough, distance(F.col("common_shares"), F.col("common_shares_usual"))),
    })
    strays = (F.col("char_distance") + F.col("word_distance")) / 2 > MOST_DISTANCE
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strays, F.lit(False)))
    return judged.drop("char_shares", "common_shares", "char_shares_usual", "common_shares_usual")
