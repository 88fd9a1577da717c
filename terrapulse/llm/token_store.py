"""Token ids in a compact store: documents compressed one by one with a shared dictionary.

Short documents compress badly alone. A zstandard dictionary trained on the id arrays
of a sample gives each of them a common start, and any document can still be read
without its neighbours. The store is a folder of two Parquet tables:

- ``dictionary``: one row, the dictionary's bytes and their SHA-256;
- ``packs``: runs of documents in ascending ``doc_id`` order. ``frames`` holds their
  compressed ids end to end; ``ends`` says where each frame ends, ``doc_ids`` and
  ``sizes`` whose it is and how many ids it has, ``dictionary`` which dictionary reads
  it. ``first_doc`` and ``last_doc`` let a scan skip packs.

Ids are unsigned little-endian integers, 16 bits wide where the vocabulary fits, else 32.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.bpe_words import library_encoder
from terrapulse.llm.texts import kept, raw, slices

# The dictionary learns from at most so many documents, and so many characters of each.
SAMPLE_DOCS = 500
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 16 << 10
PACK_BYTES = 1 << 20

PACKS = (
    "part int, pack int, first_doc long, last_doc long, start long, n_tokens long, dictionary string, width int, "
    "doc_ids array<long>, sizes array<long>, ends array<long>, frames binary"
)


def narrow(ids: bytes, end_id: int, width: int) -> bytes:
    return np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, spec: str, end_id: int, width: int) -> bytes:
    """A dictionary for id arrays like those of ``docs``; empty if they are too few to learn from."""
    rows = docs.count()
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // (2 * SAMPLE_DOCS)))) == 0)
    texts = [(r[0] or "").encode() for r in some.select(F.substring("text", 1, SAMPLE_CHARS)).limit(SAMPLE_DOCS).collect()]
    samples = [narrow(x, end_id, width) for x in library_encoder(spec).encode(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_store(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encodes ``text`` of every row, appends ``end_id`` and writes the store to the new folder ``path``.

    NULL and empty texts are stored as the end id alone; rows with a NULL ``doc_id`` come
    first; rows with equal ids are all kept, ordered by text. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    spec = open(tokenizer_file, encoding="utf-8").read()
    name = hashlib.sha256(spec.encode()).hexdigest()
    width = 2 if max([end_id, *library_encoder(spec).words.tokenizer.get_vocab().values()]) < 1 << 16 else 4
    trained = train_dictionary(docs, spec, end_id, width)
    key = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(key, bytearray(trained))], "hash string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept(f"library {name}", lambda: library_encoder(spec))
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_content_size=True)
        part, pack, start, held = TaskContext.get().partitionId(), 0, 0, 0
        ids: list = []
        sizes: list[int] = []
        frames: list[bytes] = []

        def packed() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            ends = np.cumsum([len(f) for f in frames]).tolist()
            row = [part, pack, min(known, default=None), max(known, default=None), start, sum(sizes), key, width, ids, sizes, ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for batch in slices(batches):
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), coder.encode(raw(batch["text"]))):
                ids.append(doc_id)
                sizes.append(len(encoded) // 4 + 1)
                frames.append(press.compress(narrow(encoded, end_id, width)))
                held += len(frames[-1])
                if held >= PACK_BYTES:
                    yield packed()
                    pack, start, held = pack + 1, start + sum(sizes), 0
                    ids, sizes, frames = [], [], []
        if frames:
            yield packed()

    schema = spark.createDataFrame([], PACKS).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    names, types = arrow.names, arrow.types
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, schema).write.parquet(f"{path}/packs")


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian).

    With ``doc_ids``, only packs that may hold them are read and only their frames decompressed.
    """
    dictionaries = {r["hash"]: bytes(r["bytes"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    packs = spark.read.parquet(f"{path}/packs")
    # One row for each task that wrote, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = packs.groupBy("part").agg(F.sum("n_tokens").alias("all")).select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("offset"))
    wanted = set(doc_ids) if doc_ids is not None else None
    if wanted is not None:
        packs = packs.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted))) & (F.col("last_doc") >= min(wanted)) & (F.col("first_doc") <= max(wanted))) if wanted else packs.limit(0)
    packs = packs.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v) if v else None) for k, v in dictionaries.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch[n][i].as_py() for n in batch.schema.names}
                if row["dictionary"] not in readers:
                    raise ValueError(f"no dictionary {row['dictionary']} in the store")
                expand, frames, out, at, start = readers[row["dictionary"]].decompress, row["frames"], [], 0, row["start"]
                for doc_id, size, end in zip(row["doc_ids"], row["sizes"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        out.append((doc_id, start, size, np.frombuffer(expand(frames[at:end]), f"<u{row['width']}").astype("<u4").tobytes()))
                    at, start = end, start + size
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "n_tokens", "ids"])

    return packs.select("start", "dictionary", "width", "doc_ids", "sizes", "ends", "frames").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def checksums(stored: DataFrame) -> DataFrame:
    """``read_store``'s rows with the unsigned CRC-32 of the ids in place of the ids."""
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


ship_with_tasks(__name__)
