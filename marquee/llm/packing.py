"""Pack tokenized documents into training sequences, similar documents side by side.

Each document's token counts, hashed into a short vector, are projected to a
few dimensions.  A Hilbert curve through that space gives every document one
key, and documents that lie near each other in space mostly get keys near each
other.  The documents are dealt out to tasks by ranges of the key and sorted;
each task then fills sequences one after another along the curve, cutting a
document wherever a sequence is full.

Only the projection's quantiles and the ranges come from a bounded sample.  A
few bits of the document id end the key, so a group of copies, which share
their place on the curve, can be split between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import word_ids

HASHED, AXES, AXIS_BITS, SPREAD_BITS = 1024, 8, 6, 15


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Where the points of a grid with ``2 ** bits`` steps along each axis lie on the Hilbert curve through it."""
    x = places.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the curve's turns, from the largest cells to the smallest
        for axis in x:
            flip = (axis & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ axis) & (bit - 1))
            axis ^= swap
            x[0] ^= np.where(flip, bit - 1, swap)
        bit >>= 1
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for shift in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> shift & 1)
    return key


def project(ids: np.ndarray) -> np.ndarray:
    """A document's place in space: its damped token counts, hashed, scaled to length one and projected."""
    counts = np.log1p(np.bincount(ids % HASHED, minlength=HASHED))
    return counts @ _directions() / max(np.sqrt((counts**2).sum()), 1.0)


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(5).normal(size=(HASHED, AXES))


def cut(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay documents end to end and cut them into sequences of ``size`` tokens, the rest into powers of two.

    Returns for each piece: document, start in the document, length, sequence and offset in it.
    """
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    rest = total % size
    tail = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    opens = np.r_[np.arange(0, total - rest + 1, size), total - rest + np.cumsum(tail, dtype=np.int64)]
    starts = np.unique(np.r_[opens[:-1], ends - lengths]).astype(np.int64)
    starts = starts[starts < total]
    document = np.searchsorted(ends, starts, side="right")
    sequence = np.searchsorted(opens, starts, side="right") - 1
    return document, starts - (ends - lengths)[document], np.diff(np.r_[starts, total]), sequence, starts - opens[sequence]


class Part(NamedTuple):
    """What is left of a document: its id, the ids cut off before, the document's number of ids, and the ids left."""

    doc_id: pa.Scalar
    start: int
    doc_tokens: int
    ids: np.ndarray


def fill_sequences(
    parts: list[Part], size: int, sequence: int, last: bool = False
) -> tuple[list[pa.RecordBatch], list[Part], int]:
    """The pieces of all full sequences, the parts that remain for the next one, and its number.

    With ``last``, the remaining parts are cut into sequences too.
    """
    document, start, length, order, offset = cut(np.array([len(p.ids) for p in parts]), size)
    full = int(length.sum()) // size
    made = len(order) if last else int(np.searchsorted(order, full))
    left = dict(zip(document[made:][::-1].tolist(), start[made:][::-1].tolist(), strict=True))
    rest = [Part(parts[d].doc_id, parts[d].start + s, parts[d].doc_tokens, parts[d].ids[s:]) for d, s in reversed(left.items())]
    if not made:
        return [], rest, sequence
    taken = [(parts[d], s, n) for d, s, n in zip(document[:made], start[:made], length[:made], strict=True)]
    columns = {
        "doc_id": pa.array([p.doc_id for p, _, _ in taken], parts[0].doc_id.type),
        "start": pa.array([p.start + s for p, s, _ in taken], pa.int64()),
        "length": pa.array(length[:made]),
        "doc_tokens": pa.array([p.doc_tokens for p, _, _ in taken], pa.int64()),
        "sequence_id": pa.array(sequence + order[:made]),
        "offset": pa.array(offset[:made]),
        "ids": pa.array([p.ids[s : s + n].tobytes() for p, s, n in taken], pa.binary()),
    }
    return [pa.RecordBatch.from_pydict(columns)], rest, sequence + full


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    size: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 4_000,
) -> DataFrame:
    """Pack every document's token ids, each ended by ``end_id``, into sequences of ``size``.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens`` (ids of the document), ``sequence_id``,
    ``offset`` (of the piece in its sequence) and ``ids`` (little-endian unsigned
    32-bit).  Each id is in exactly one piece and sequences have no gaps.  All
    sequences are full but for the last few of each task, whose lengths are
    powers of two, so nothing needs padding.  NULL and empty texts have just the
    end id; repeated rows are packed one by one; an empty table gives no rows.
    ``sample_rows`` bounds the sample that evens out the tasks.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
        (F.xxhash64(id_col).bitwiseAND(F.lit((1 << SPREAD_BITS) - 1))).alias("spread"),
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_json)
        for batch in batches:
            where = [project(np.frombuffer(i, words.dtype)) for i in words.of_texts(t.as_py() for t in batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(where, pa.list_(pa.float64())), batch["spread"]], ["place", "spread"])

    rows = docs.count()
    drawn = docs.sample(min(1.0, sample_rows / max(rows, 1)), seed=3)
    drawn = drawn.mapInArrow(place, "place array<double>, spread long").toPandas()
    places = np.array(drawn["place"].tolist()).reshape(-1, AXES) if len(drawn) else np.zeros((1, AXES))
    steps = np.quantile(places, np.arange(1, 1 << AXIS_BITS) / (1 << AXIS_BITS), axis=0).T

    def curve_keys(places: np.ndarray, spread: np.ndarray) -> np.ndarray:
        grid = np.stack([np.searchsorted(s, p, side="right") for s, p in zip(steps, places.T, strict=True)], axis=1)
        return hilbert_keys(grid, AXIS_BITS) << SPREAD_BITS | spread

    keys = np.sort(curve_keys(places, drawn["spread"].to_numpy(np.int64) if len(drawn) else np.zeros(1, np.int64)))
    ranges = keys[np.arange(1, tasks) * len(keys) // tasks]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_json)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = list(words.of_texts(t.as_py() for t in batch["text"]))
            where = np.stack([project(np.frombuffer(i, words.dtype)) for i in ids])
            key = curve_keys(where, batch["spread"].to_numpy())
            task = np.searchsorted(ranges, key, side="right")
            columns = [batch["doc_id"], pa.array(task, pa.int32()), pa.array(key), pa.array([i + end for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "task", "key", "ids"])

    dtype = word_ids(tokenizer_json).dtype

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts, sequence = [], None
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            sequence = (batch["task"][0].as_py() << 40) if sequence is None else sequence
            ids = [np.frombuffer(i.as_py(), dtype).astype("<u4") for i in batch["ids"]]
            new = [Part(d, 0, len(i), i) for d, i in zip(batch["doc_id"], ids, strict=True)]
            pieces, open_parts, sequence = fill_sequences([*open_parts, *new], size, sequence)
            yield from pieces
        if open_parts:
            yield from fill_sequences(open_parts, size, sequence, last=True)[0]

    tokens = docs.mapInArrow(tokenize, f"doc_id {kind}, task int, key long, ids binary")
    along = tokens.repartitionById(tasks, F.col("task")).sortWithinPartitions("task", "key", "doc_id")
    return along.mapInArrow(
        fill, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
