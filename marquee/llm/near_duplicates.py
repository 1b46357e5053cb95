"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has one bit per hash position, set when more than
half of its word shingles' hashes have it set; similar texts differ in few
bits.  Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and links chain into components.

Finding the linked pairs is a range search in Hamming space.  A tree of
vantage points splits the fingerprints: each node keeps those within some
distance of its vantage point inside and the rest outside.  By the triangle
inequality two linked fingerprints on different sides lie within ``max_bits``
of the boundary, so copying the outer ones near the boundary to the inside
makes every linked pair meet in at least one shard.  The upper part of the tree
is drawn from a bounded sample (it decides only how even the shards are, never
which pairs are found) and deals the fingerprints out to Spark's tasks; each
task goes on splitting its shard in the same way and compares what is left pair
by pair.

Where fingerprints crowd so closely that no vantage point separates them, a
shard would hold an unbounded number of them.  Such fingerprints are instead
dealt out by the values they can reach with half of the allowed bits: two of
them are within ``max_bits`` exactly if they share such a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import component_of_linked
from marquee.session import materialize

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number.

    A-Z are lower-cased; words are what ASCII white space separates.  Shingles
    are runs of ``shingle_words`` words, repeats included; a shorter text is one
    shingle, and a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))),
        np.uint64,
        len(words) - n + 1,
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(), minlength=2048
    ).reshape(8, 256)
    majority = (byte_counts @ _BITS_OF_BYTE).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row; a NULL text has no words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        each, f"doc_id {kind}, fingerprint long"
    )


# --- vantage-point trees ---------------------------------------------------------------------------------------------


@dataclass
class VantageTree:
    """Nodes in arrays: a node's vantage point and boundary, and its inner and outer child; leaves have child -1."""

    point: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    crowded: np.ndarray

    def shards(self, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(index, leaf) for every shard that a fingerprint belongs or is copied to."""
        index, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        done = []
        while len(index):
            leaf = self.inner[node] < 0
            done.append((index[leaf], node[leaf]))
            index, node = index[~leaf], node[~leaf]
            beyond = np.bitwise_count(prints[index] ^ self.point[node]).astype(np.int64) - self.radius[node]
            inside, outside = beyond <= max_bits, beyond > 0
            index, node = (
                np.concatenate([index[inside], index[outside]]),
                np.concatenate([self.inner[node[inside]], self.outer[node[outside]]]),
            )
        return np.concatenate([i for i, _ in done]), np.concatenate([n for _, n in done])


def best_split(prints: np.ndarray, max_bits: int, rng: np.random.Generator, tries: int = 8) -> tuple[int, int] | None:
    """The vantage point and radius that leave the fewest pairs to compare, or None if none leaves under nine tenths."""
    best, found = 0.9 * len(prints) ** 2, None
    for point in prints[rng.integers(len(prints), size=tries)]:
        within = np.cumsum(np.bincount(np.bitwise_count(prints ^ point), minlength=65 + max_bits))
        pairs = within[max_bits:].astype(float) ** 2 + (len(prints) - within[: 65]).astype(float) ** 2
        pairs[within[:65] == len(prints)] = np.inf
        if pairs.min() < best:
            best, found = pairs.min(), (int(point), int(pairs.argmin()))
    return found


def grow_tree(sample: np.ndarray, share: float, max_bits: int, seed: int = 0) -> VantageTree:
    """Split a sample until a node holds no more than ``share`` of it; nodes that can't be split are marked crowded."""
    rng, nodes, todo = np.random.default_rng(seed), [], [(0, sample)]
    nodes.append([0, 0, -1, -1, False])
    while todo:
        at, prints = todo.pop()
        if len(prints) <= max(share * len(sample), 1):
            continue
        split = best_split(prints, max_bits, rng)
        if split is None:
            nodes[at][4] = True
            continue
        point, radius = split
        far = np.bitwise_count(prints ^ np.uint64(point))
        nodes[at][:4] = [point, radius, len(nodes), len(nodes) + 1]
        todo += [(len(nodes), prints[far <= radius + max_bits]), (len(nodes) + 1, prints[far > radius])]
        nodes += [[0, 0, -1, -1, False], [0, 0, -1, -1, False]]
    point, *rest = zip(*nodes, strict=True)
    return VantageTree(np.array(point, np.uint64), *map(np.array, rest))


def reach(bits: int) -> np.ndarray:
    """Masks that flip at most ``bits`` of 64 bits."""
    return np.array([sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(64), n)], np.uint64)


def spanning_links(prints: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the distinct ``prints`` with the smallest one it reaches over the pairs of indices (a, b)."""
    smallest = np.arange(len(prints))
    while True:
        before = smallest.copy()
        low = np.minimum(smallest[a], smallest[b])
        np.minimum.at(smallest, a, low)
        np.minimum.at(smallest, b, low)
        smallest = smallest[smallest]
        if (before == smallest).all():
            member = np.flatnonzero(smallest != np.arange(len(prints)))
            return prints[member], prints[smallest[member]]


def links_by_value(values: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between prints that stand beside the same value."""
    distinct, index = np.unique(prints, return_inverse=True)
    order = np.lexsort((index, values))
    values, index = values[order], index[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return spanning_links(distinct, index, np.repeat(index[first], np.diff(np.r_[first, len(values)])))


def links_within(prints: np.ndarray, max_bits: int, block: int = 1024, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all distinct ``prints`` within ``max_bits`` of each other, directly or over others.

    Splits by vantage points down to ``block`` prints and compares those pair by
    pair.  A crowded part that can't be split is linked by shared values.
    """
    rng, todo, found = np.random.default_rng(seed), [prints], []
    while todo:
        part = todo.pop()
        if len(part) <= block:
            near = np.bitwise_count(part[:, None] ^ part) <= max_bits
            if np.count_nonzero(near) > len(part):
                found.append(spanning_links(np.sort(part), *np.nonzero(near[np.ix_(o := np.argsort(part), o)])))
        elif split := best_split(part, max_bits, rng, tries=3):
            far = np.bitwise_count(part ^ np.uint64(split[0]))
            todo += [part[far <= split[1] + max_bits], part[far > split[1]]]
        else:
            masks = reach(max_bits // 2)
            found.append(links_by_value((part[:, None] ^ masks).ravel(), np.repeat(part, len(masks))))
    nothing = np.empty(0, np.uint64)
    return tuple(np.concatenate([nothing, *x]) for x in zip(*found, strict=True)) if found else (nothing, nothing)


# --- the jobs --------------------------------------------------------------------------------------------------------


def near_fingerprints(
    distinct: DataFrame, max_bits: int = 2, shard_rows: int = 16_384, sample_rows: int = 20_000
) -> DataFrame:
    """Links between distinct ``fingerprint`` values that differ in at most ``max_bits`` bits, an even number.

    Returns ``fingerprint, other``: enough links to connect whatever such pairs
    connect, not every pair.  ``sample_rows`` bounds the sample from which the
    tree is drawn and ``shard_rows`` is the shard size it aims at.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    rows = distinct.count()
    sample = distinct.select("fingerprint").sample(min(0.5, sample_rows / max(rows, 1)), seed=7).limit(2 * sample_rows)
    drawn = np.sort(sample.toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    tree = grow_tree(drawn, shard_rows / max(rows, 1), max_bits)
    masks, parts = reach(max_bits // 2), np.uint64(1 + rows // shard_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                prints = batch.column(0).slice(start, 8192).to_numpy().view(np.uint64)
                index, shard = tree.shards(prints, max_bits)
                crowded = tree.crowded[shard]
                index, shard, close = index[~crowded], shard[~crowded], prints[np.unique(index[crowded])]
                values = (close[:, None] ^ masks).ravel()
                columns = (
                    np.concatenate([shard, -1 - (values % parts).astype(np.int64)]),
                    np.concatenate([np.zeros(len(index), np.int64), values.view(np.int64)]),
                    np.concatenate([prints[index], np.repeat(close, len(masks))]).view(np.int64),
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "value", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        prints = shard["fingerprint"].to_numpy().view(np.uint64)
        if shard["shard"][0].as_py() >= 0:
            one, other = links_within(prints, max_bits)
        else:
            one, other = links_by_value(shard["value"].to_numpy(), prints)
        return pa.table({"fingerprint": one.view(np.int64), "other": other.view(np.int64)})

    return (
        distinct.select("fingerprint")
        .mapInArrow(deal, "shard long, value long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(link, "fingerprint long, other long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id that is reachable over
    fingerprints at most ``max_bits`` bits apart, the row's own included.
    Documents without words (NULL, empty or white space) have fingerprint 0 and
    are linked like any other.  Other columns of ``docs`` are ignored; an empty
    table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = component_of_linked(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = materialize(
        distinct.join(members, "fingerprint", "left").withColumn("component_id", F.coalesce("component_id", "fingerprint"))
    )
    smallest = named.groupBy("component_id").agg(F.min("first_id").alias("smallest_id"))
    of_print = named.join(smallest, "component_id").select("fingerprint", "smallest_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("smallest_id").alias("component_id"),
    )
