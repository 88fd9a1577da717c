"""Reading texts inside tasks, and storing intermediate tables for all executors."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.sources.tables import run_dir

# Rows that one step of a task handles together; long texts make a step smaller.
STEP_ROWS = 1000
STEP_BYTES = 4 << 20
# Largest bitmap that `likely_in` broadcasts, as a power of two: 32 MB.
MOST_BITS = 28


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Applies ``fn`` to slices of each partition; it returns a dict with the columns of ``schema``; others are ignored.

    Slices hold at most ``STEP_ROWS`` rows and about ``STEP_BYTES`` bytes (one
    longer row makes a slice of its own), so memory does not depend on batch sizes.
    """
    target = df.sparkSession.createDataFrame([], schema).schema
    names, types = [f.name for f in target], [_arrow(f.dataType) for f in target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, asked = _process_memory()
        asked.clear()
        for part in slices(batches):
            out = fn(part)
            for name in held.keys() - asked:  # left by another operator's task
                del held[name]
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types)], names)

    return df.mapInArrow(run, target)


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.num_rows
        step = max(1, min(STEP_ROWS, rows * STEP_BYTES // max(1, batch.nbytes)))
        for at in range(0, rows, step):
            yield batch.slice(at, step)


def _process_memory() -> tuple[dict, set]:
    """What this Python process keeps, by name, and the names that its present task has asked for."""
    memory = sys.modules.setdefault("terrapulse_process_memory", types.ModuleType("terrapulse_process_memory")).__dict__
    return memory.setdefault("held", {}), memory.setdefault("asked", set())


def kept(name: str, make: Callable):
    """What ``make`` returns, made once in each Python process.

    Spark's Python workers outlive their tasks, so a later task finds what an earlier one prepared.
    A task of ``map_texts`` that doesn't ask for it frees it.
    """
    held, asked = _process_memory()
    asked.add(name)
    if name not in held:
        held[name] = make()
    return held[name]


def raw(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL is the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, alike on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(out)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added as long as ``df`` has such a column, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def likely_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may stand in the stored table ``keys``: all that do, and some others.

    Put before a join on few keys, it keeps most other rows out of the shuffle. Each key sets
    a bit of a bitmap that is broadcast; with very many keys more rows pass. NULL never does.
    """
    bits = 1 << min(MOST_BITS, max(15, (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    bitmaps = keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("its_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("its_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("its_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.where(F.col(column).isNotNull()).join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("its_bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*df.columns)


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and returns the written table.

    Later steps read it instead of repeating the work, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ship_with_tasks(__name__)
