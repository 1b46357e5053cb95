"""How document filters overlap: what each removes alone, after others, and on average over all orders.

One pass over a text's bytes measures it for all filters.  A table gives, for the
state before a byte (outside or inside a word) and the byte, what the byte adds: a
word's start or end, a capital, a symbol, a character.  The words between are put
into a hash table, which compares them byte by byte where their hashes agree.

What the filters do in any order depends only on which of them a document fails, so
documents are counted by that first.  The orders are then worked out on those counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STARTS, ENDS, CAPITAL, SYMBOL, CHARACTER = (1 << i for i in range(5))
SPACES, SYMBOLS = b" \t\n\v\f\r", b"#$%&*|"
#: Failure conditions on a text's measures, and "repeat" for a text that a document with a smaller id has too.
FILTERS = {
    "A": "words < 50",
    "B": "100 * distinct_words < 65 * words",
    "C": "100 * capitals > 5 * characters",
    "D": "symbols > 0",
    "E": "repeat",
}
MEASURES = ("words", "distinct_words", "capitals", "characters", "symbols")


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds, by state (0 outside, 1 inside a word) and byte; and the state after each byte."""
    codes = np.arange(256)
    inside = ~np.isin(codes, list(SPACES))
    adds = (
        CHARACTER * ((codes & 0xC0) != 0x80)
        | CAPITAL * ((codes >= ord("A")) & (codes <= ord("Z")))
        | SYMBOL * np.isin(codes, list(SYMBOLS))
    )
    return np.stack([adds | STARTS * inside, adds | ENDS * ~inside]).astype(np.uint8), inside.astype(np.uint8)


ADDS, NEXT_STATE = transducer()


def measure(text: bytes) -> tuple[int, ...]:
    """The :data:`MEASURES` of one text."""
    codes = np.frombuffer(text, np.uint8)
    states = np.r_[np.uint8(0), NEXT_STATE[codes]]
    adds = ADDS[states[:-1], codes]
    starts, ends = np.flatnonzero(adds & STARTS).tolist(), np.flatnonzero(adds & ENDS).tolist()
    words = set(map(text.__getitem__, map(slice, starts, [*ends, len(text)] if states[-1] else ends)))
    return len(starts), len(words), *(int(np.count_nonzero(adds & kind)) for kind in (CAPITAL, CHARACTER, SYMBOL))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with each text replaced by a digest and its measures; a NULL text counts as an empty one."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.withColumn("text", text).withColumn("digest", F.unhex(F.sha2("text", 256)))
    kept = [f for f in docs.schema if f.name != "text"]

    def measure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py() or b"") for t in batch["text"]], np.int64).reshape(-1, len(MEASURES))
            columns = [batch[f.name] for f in kept] + [pa.array(c) for c in found.T]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *MEASURES])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{m} long" for m in MEASURES)])
    return docs.mapInArrow(measure_rows, fields)


def _bits(names: str) -> int:
    return sum(1 << "".join(FILTERS).index(name) for name in names)


def failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents per ``part`` and set of failed filters (``failed``, a bit each): ``docs``, and the ``good`` and ``toxic`` ones."""
    rows = measured(docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text"))
    alone = sum((F.expr(rule).cast("int") * _bits(name) for name, rule in FILTERS.items() if rule != "repeat"), F.lit(0))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.select("doc_id", "part", "digest", alone.alias("failed")).join(known, "doc_id", "left")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    # Copies are counted before their smallest id is known, so a text of any number of copies is a few rows.
    same = rows.groupBy("digest", "part", "failed", *flags, F.col("doc_id").isNull()).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    is_first = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("long")
    counted = same.withColumn("kept", F.coalesce(is_first, F.col("docs")))
    either = F.array(
        F.struct(F.col("failed"), F.col("kept").alias("docs")),
        F.struct((F.col("failed") + _bits("E")).alias("failed"), (F.col("docs") - F.col("kept")).alias("docs")),
    )
    counted = counted.select("part", "good", "toxic", F.inline(either))
    return counted.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"),
        *(F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effect of each filter at each step of every order in which the filters can be applied.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``part``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic`` for some documents.  Other columns are ignored.

    Returns, per part (``""`` for NULL), ``filter_order`` and ``step`` (from 1), counts
    of documents: ``kept`` after the step; ``removed`` at it; ``redundant``, which fail
    the step's filter but were removed before; ``unique_fails``, which fail no other;
    ``good_lost`` and ``toxic_lost``, removed here and labelled so; ``shapley``, removed
    by this filter summed over all orders.  Without documents there are no parts.

    Of documents with equal texts all but one with the smallest id are repeats.  Rows
    without an id are never repeats.
    """
    names, orders = "".join(FILTERS), ["".join(p) for p in permutations(FILTERS)]
    steps = [(order, i + 1, _bits(order[:i]), _bits(name)) for order in orders for i, name in enumerate(order)]
    places = sorted({(before, own) for _, _, before, own in steps})
    failed, before, own = F.col("failed"), F.col("before"), F.col("own")
    fails, removed_before = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0

    def total(condition: Column, of: str | Column = "docs") -> Column:
        return F.sum(F.when(condition, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("long")

    every_place = F.array(*(F.struct(F.lit(b).alias("before"), F.lit(o).alias("own")) for b, o in places))
    counts = failure_counts(docs, labels, part).select("*", F.inline(every_place)).groupBy("part", "before", "own").agg(
        total(~fails & ~removed_before).alias("kept"),
        total(fails & ~removed_before).alias("removed"),
        total(fails & removed_before).alias("redundant"),
        total(failed == own).alias("unique_fails"),
        total(fails & ~removed_before, "good").alias("good_lost"),
        total(fails & ~removed_before, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        total(fails, F.col("docs") * F.expr(f"{len(orders)} div greatest(bit_count(failed), 1)")).alias("shapley"),
    )
    table = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return counts.join(F.broadcast(table), ["before", "own"]).select("part", "filter_order", "step", *counts.columns[3:])
