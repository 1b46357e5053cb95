"""Passages that repeat across documents, found by chaining shared word k-mers.

Every run of five words is a seed, so that passages with many changed words still
share some.  Documents are dealt into slices.  Each slice names its different seeds
once, and learns which of them other documents have too.  For those it then asks for the
first place, in the document with the smallest id, of the seed and of some longer runs of
words that start with one: a phrase can occur earlier in some other text, but a run as long
as a whole passage only where the passage does.  So a phrase that a third of all documents
share is one question per slice, and no list of its places is ever made.

Per document, the links to one source are chained: ordered matches in both texts, at a
price for gaps, with a Fenwick tree for the best predecessor.  The words around each chain
are then aligned with the source's, which closes the gaps, extends both ends and counts
the words that differ.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import materialize

SEED_WORDS, RUN_GAP = 5, 20
SLICE_BYTES = 8_000_000  # text whose words a task holds at a time
PART_BYTES = 1 << 18
WINDOW = 8  # a power of two
SPACE = re.compile(rb"[\t-\r ]")
CHAINS = "chains of repeated passages"  # a column name that tables don't have
#: Bytes that the numbers passed between slices and blocks take.
WIDTHS = {"keys": 4, "docs": 8, "places": 4}
LEAST_SPAN = 0.2  # of a passage's words, over which its chain has to reach
GAP_COST, MAX_GAP, MARGIN, PAGE = 0.25, 40, 64, 64
BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, np.uint64(b))]) for b in (BASE, pow(BASE, -1, 1 << 64))
    )


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in bytes) of each word; A-Z count as a-z, and ASCII white space separates words."""
    found, at = [], 0
    while at < len(text) or not found:  # long texts in parts, which end at white space
        end = SPACE.search(text, at + PART_BYTES) if len(text) > at + PART_BYTES else None
        part = text[at : end.start() if end else len(text)]
        hashes, starts, ends = _hash_part(part)
        found.append((hashes, starts + at, ends + at))
        at += len(part) or 1
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found, strict=True)))


def _hash_part(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(text.lower(), np.uint8)
    inside = np.r_[False, (codes != 32) & ((codes < 9) | (codes > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(2 * PART_BYTES, 1 << len(codes).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * power[: len(codes)], dtype=np.uint64)]
    return _mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; the last places, which have fewer, get one that means nothing."""
    after = lambda x, k: np.r_[x[k:], np.zeros(min(k, len(x)), np.uint64)]
    out, length, power, size = np.zeros(len(words), np.uint64), 0, words, 1
    while size <= n:  # power is the hash of the next ``size`` words
        shift = np.uint64(pow(BASE, size, 1 << 64))
        if n & size:
            out, length = out * shift + after(power, length), length + size
        power, size = power * shift + after(power, size), 2 * size
    return _mix(out + np.uint64(n))


def run_lengths(min_words: int) -> list[int]:
    """How long the runs are whose first places are asked for: seeds, then doubled runs, then almost whole passages.

    Of runs longer than seeds, one in each :data:`WINDOW` in a row is asked for, so
    every repeat of ``min_words`` has one of the longest.
    """
    lengths, longest = [SEED_WORDS], min_words - WINDOW + 1
    while 4 * lengths[-1] <= longest:
        lengths.append(2 * lengths[-1])
    return lengths + [longest] * (longest > lengths[-1])


def smallest_of_windows(hashes: np.ndarray) -> np.ndarray:
    """Which hashes are the smallest among some :data:`WINDOW` in a row; the largest number stands for places without one."""
    none = np.iinfo(np.uint64).max
    low = np.r_[hashes, np.full(WINDOW - 1, none)]
    for step in (1 << i for i in range(WINDOW.bit_length() - 1)):
        low = np.minimum(low[:-step], low[step:])
    # A hash is the smallest of a window if it equals the highest of the lows of the windows around it.
    high = np.r_[np.zeros(WINDOW - 1, np.uint64), low]
    for step in (1 << i for i in range(WINDOW.bit_length() - 1)):
        high = np.maximum(high[:-step], high[step:])
    return (hashes == high) & (hashes != none)


class Slice:
    """The words of some documents, in the order of their ids."""

    def __init__(self, docs: pa.Table):
        ids = docs["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = [t.as_py() or b"" for t in docs["text"].take(pa.array(order))]
        self.words, starts, _ = hash_words(b" ".join(texts))
        edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        sizes = np.diff(edges)
        self.doc_id = np.repeat(ids[order], sizes)
        ends = np.cumsum(sizes)
        self.at = np.arange(len(self.words)) - np.repeat(ends - sizes, sizes)
        self.left = np.repeat(ends, sizes) - np.arange(len(self.words))

    def keys(self, n: int, blocks: int, rows: np.ndarray | None = None, some: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rows from which ``n`` words follow in their document, and for each its key: the block above 32 bits of the run's hash.

        With ``some``, only those that are the smallest of a window.
        """
        rows, hashes = np.flatnonzero(self.left >= n) if rows is None else rows[self.left[rows] >= n], run_hashes(self.words, n)
        if some:
            sparse = np.full(len(hashes), np.iinfo(np.uint64).max)
            sparse[rows] = hashes[rows]
            rows = np.flatnonzero(smallest_of_windows(sparse))
        hashes = hashes[rows]
        return rows, (hashes >> np.uint64(32)) % np.uint64(blocks) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def runs_of(rows: np.ndarray, n: int) -> np.ndarray:
    """Those of some ascending rows after which the next ``n - 1`` are there as well."""
    return rows[: len(rows) - n + 1][rows[n - 1 :] - rows[: len(rows) - n + 1] == n - 1] if len(rows) >= n else rows[:0]


def groups(key: np.ndarray, *then: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts by ``key`` and then by others, where each different key starts in it, and how often it occurs."""
    order = np.lexsort((*then[::-1], key)) if then else np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0][: len(key)])
    return order, starts, np.diff(np.r_[starts, len(key)])


def to_planes(name: str, numbers: np.ndarray) -> bytes:
    """Numbers with the bytes of equal weight together, which compresses better; sorted keys as differences."""
    numbers = np.diff(numbers, prepend=0) if name == "keys" else numbers
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : WIDTHS[name]].T).tobytes()


def from_planes(name: str, data: pa.BinaryScalar) -> np.ndarray:
    given = np.frombuffer(data.as_py(), np.uint8).reshape(WIDTHS[name], -1).T
    numbers = np.zeros((len(given), 8), np.uint8)
    numbers[:, : WIDTHS[name]] = given
    numbers = numbers.reshape(-1).view("<i8")
    return np.cumsum(numbers) if name == "keys" else numbers


def chain(at: np.ndarray, source_at: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of :func:`covered_chains`."""
    return [runs for runs, _ in covered_chains(at, source_at)]


def covered_chains(at: np.ndarray, source_at: np.ndarray) -> list[tuple[list[tuple[int, int, int]], int]]:
    """Chains of matching runs (start, start in the source, words), each from at least two seeds, and how many words its seeds cover.

    Seeds on one diagonal that follow each other closely form a run.  A run
    extends the chain that scores best before it in both texts; words matched
    count one each, words skipped in either text cost ``GAP_COST``.
    """
    order = np.lexsort((at, at - source_at))
    at, source_at = at[order], source_at[order]
    apart = (np.diff(at - source_at) != 0) | (np.diff(at) > SEED_WORDS + RUN_GAP)
    first = np.flatnonzero(np.r_[True, apart])
    last = np.r_[first[1:], len(at)] - 1
    covered = np.r_[0, np.cumsum(np.minimum(np.diff(at), SEED_WORDS))]
    covered = covered[last] - covered[first] + SEED_WORDS
    runs = np.stack([at[first], source_at[first], at[last] - at[first] + SEED_WORDS, last - first + 1, covered], axis=1)
    runs = sorted(map(tuple, runs.tolist()))
    ends = sorted({s + n for _, s, n, *_ in runs})
    place = {end: i + 1 for i, end in enumerate(ends)}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)  # best (score + cost of its end, run) by end in the source
    by_end, done = sorted(range(len(runs)), key=lambda r: runs[r][0] + runs[r][2]), 0
    score, before = [0.0] * len(runs), [-1] * len(runs)
    source_ends = np.array(ends)
    for r, (a, s, n, *_) in enumerate(runs):
        while done < len(runs) and runs[by_end[done]][0] + runs[by_end[done]][2] <= a:
            j = by_end[done]
            end, source_end = runs[j][0] + runs[j][2], runs[j][1] + runs[j][2]
            node, entry = place[source_end], (score[j] + GAP_COST * (end + source_end), j)
            while node <= len(ends):
                tree[node] = max(tree[node], entry)
                node += node & -node
            done += 1
        best, node = (-np.inf, -1), int(np.searchsorted(source_ends, s, side="right")) if len(runs) > 1 else 0
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain, j = best[0] - GAP_COST * (a + s), best[1]
        if gain > 0 and max(a - runs[j][0] - runs[j][2], s - runs[j][1] - runs[j][2]) <= MAX_GAP:
            score[r], before[r] = n + gain, j
        else:
            score[r] = n
    used, out = [False] * len(runs), []
    for r in sorted(range(len(runs)), key=lambda r: -score[r]):
        found, met, words = [], 0, 0
        while r >= 0 and not used[r]:
            used[r] = True
            found.append(runs[r][:3])
            met, words = met + runs[r][3], words + runs[r][4]
            r = before[r]
        if met > 1:
            out.append((found[::-1], words))
    return out


def needed_chains(chains: list[tuple[int, list, int]], min_words: int, similarity: float) -> list[tuple[int, list]]:
    """Source and runs of a document's chains, without those inside another that is sure to be a repeated passage.

    Sure are long chains whose seeds leave out at most half of the words that may differ.
    """
    spans = [(runs[0][0], runs[-1][0] + runs[-1][2]) for _, runs, _ in chains]
    sure = [
        (a, -b, i) for i, ((a, b), (*_, covered)) in enumerate(zip(spans, chains, strict=True))
        if b - a >= min_words and b - a - covered <= (1 - similarity) / 2 * (b - a)
    ]
    sure.sort()
    # For each start, the sure chain from there or before that reaches furthest.
    furthest = list(accumulate(sure, lambda x, y: y if y[1] < x[1] else x))
    kept = []
    for i, (a, b) in enumerate(spans):
        before = bisect_right(sure, (a, 1, 0))
        if not before or -furthest[before - 1][1] < b or furthest[before - 1][2] == i:
            kept.append(chains[i][:2])
    return kept


def _differing(a: list[int], b: list[int]) -> int:
    """Fewest words to insert, delete or replace to turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word lists match from their start, and the words replaced: +1 a match, -3 a difference."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    score = np.cumsum(np.where(same, 1, -3))
    lost = np.flatnonzero(np.maximum.accumulate(score) - score > 8) if n else []
    score = score[: lost[0]] if len(lost) else score
    if not len(score) or score.max() <= 0:
        return 0, 0
    length = int(score.argmax()) + 1
    return length, int(length - same[:length].sum())


def align(words: np.ndarray, source: np.ndarray, runs: list[tuple[int, int, int]]) -> tuple[int, int, int, int]:
    """Start, length, start in the source and differing words of the passage around a chain."""
    a, s, _ = runs[0]
    back, edits = _extend(words[max(0, a - MARGIN) : a][::-1], source[max(0, s - MARGIN) : s][::-1])
    start, source_start, at, source_at = a - back, s - back, a, s
    for a, s, n in runs:
        edits += _differing(words[at:a].tolist(), source[source_at:s].tolist())
        edits += int((words[a : a + n] != source[s : s + n]).sum())
        at, source_at = a + n, s + n
    more, replaced = _extend(words[at : at + MARGIN], source[source_at : source_at + MARGIN])
    return start, at + more - start, source_start, edits + replaced


PACK = "to int, origin int, keys binary"


def _packs(origin: int, key: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Sorted keys of a slice and what belongs to each, a row for every block they go to."""
    block = (key >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, np.diff(block) != 0][: len(key)])
    parts = [slice(*ends) for ends in pairwise(np.r_[starts, len(key)])]
    columns = {"keys": (key & np.uint64(0xFFFFFFFF)).astype(np.int64), **columns}
    data = {n: pa.array([to_planes(n, c[p]) for p in parts], pa.binary()) for n, c in columns.items()}
    return pa.table({"to": pa.array(block[starts]), "origin": pa.array(np.full(len(starts), origin, np.int32)), **data})


def _chained(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """``doc_id`` with its chains: source, first source word and words to fetch, and the runs."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, lengths = 1 + size // SLICE_BYTES, run_lengths(min_words)
    by_slice = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("slice")).groupBy("slice")

    def name_seeds(docs: pa.Table) -> pa.Table:
        """The slice's different seeds."""
        _, key = Slice(docs).keys(SEED_WORDS, blocks)
        key.sort()
        return _packs(docs["slice"][0].as_py(), key[np.r_[True, np.diff(key) != 0][: len(key)]])

    def find_shared(packs: pa.Table) -> pa.Table:
        """A bit for each seed: whether other slices have it too."""
        keys = [from_planes("keys", k) for k in packs["keys"]]
        order, _, times = groups(np.concatenate(keys))
        shared = np.empty(len(order), bool)
        shared[order] = np.repeat(times > 1, times)
        bits = [np.packbits(s).tobytes() for s in np.split(shared, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"slice": packs["origin"], "block": packs["to"], "shared": pa.array(bits, pa.binary())})

    def ask(docs: pa.Table, shared: pa.Table) -> pa.Table:
        """For runs of seeds that other documents have too: the first place in the slice, and in its last bit whether other documents of the slice have more."""
        part = Slice(docs)
        rows, key = part.keys(SEED_WORDS, blocks)
        order, starts, times = groups(key)
        block = key[order][starts] >> np.uint64(32)
        sizes = np.diff(np.flatnonzero(np.r_[True, np.diff(block) != 0, True])) if len(block) else []
        bits = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n) for b, n in zip(shared.sort_by("block")["shared"], sizes, strict=True)]
        known = np.concatenate([np.empty(0, np.uint8), *bits]) > 0
        ids, again = part.doc_id[rows][order], np.empty(len(rows), bool)
        again[order] = np.repeat(known | (ids[starts] != ids[starts + times - 1]), times)
        found = [part.keys(n, blocks, runs_of(rows[again], n - SEED_WORDS + 1), some=n > SEED_WORDS) for n in lengths]
        rows, key = (np.concatenate(x) for x in zip(*found, strict=True))
        order, starts, times = groups(key)
        first, ids = rows[order][starts], part.doc_id[rows][order]
        places = part.at[first] * 2 + (ids[starts] != ids[starts + times - 1])
        return _packs(docs["slice"][0].as_py() if docs.num_rows else 0, key[order][starts], docs=part.doc_id[first], places=places)

    def answer(packs: pa.Table) -> pa.Table:
        """The first place of all for each run, to slices that have the run in a later document."""
        columns = {c: [from_planes(c, x) for x in packs[c]] for c in WIDTHS}
        key, ids, places = map(np.concatenate, columns.values())
        order, starts, times = groups(key, ids, places)
        first = np.empty(len(key), np.int64)
        first[order] = np.repeat(order[starts], times)
        later = (ids[first] < ids) | (places & 1 == 1)
        ends = np.cumsum([0, *map(len, columns["keys"])])
        rows = [a + np.flatnonzero(later[a:b]) for a, b in pairwise(ends)]
        found = {"keys": key, "docs": ids[first], "places": places[first] >> 1}
        packed = {n: pa.array([to_planes(n, c[r]) for r in rows], pa.binary()) for n, c in found.items()}
        return pa.table({"slice": packs["origin"], "block": packs["to"], **packed})

    def chain_slice(docs: pa.Table, answers: pa.Table) -> pa.Table:
        names = ("doc_id", "source_id", "low", "high", "runs")
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()))
        rows = list(_slice_chains(Slice(docs), answers, blocks, min_words, similarity)) if answers.num_rows else []
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [()] * 5, kinds, strict=True)], names)

    named = by_slice.applyInArrow(name_seeds, PACK)
    shared = named.groupBy("to").applyInArrow(find_shared, "slice int, block int, shared binary")
    asked = by_slice.cogroup(shared.groupBy("slice")).applyInArrow(ask, f"{PACK}, docs binary, places binary")
    places = asked.groupBy("to").applyInArrow(answer, "slice int, block int, keys binary, docs binary, places binary")
    return by_slice.cogroup(places.groupBy("slice")).applyInArrow(chain_slice, "doc_id long, source_id long, low int, high int, runs array<int>")


def _slice_chains(part: Slice, answers: pa.Table, blocks: int, min_words: int, similarity: float) -> Iterator[tuple]:
    """The chains of a slice's documents: document, source, first source word and words to fetch, and the runs."""
    answers = answers.sort_by("block")
    low, source_id, source_at = ([from_planes(c, x) for x in answers[c]] for c in WIDTHS)
    known = np.concatenate([k | b << 32 for k, b in zip(low, answers["block"].to_pylist(), strict=True)]).astype(np.uint64)
    source_id, source_at = np.concatenate(source_id), np.concatenate(source_at)
    maybe = np.zeros(1 << 24, bool)  # rules out most keys without searching them
    maybe[known & np.uint64(0xFFFFFF)] = True
    seeds, linked, lengths = None, [], run_lengths(min_words)
    for n in lengths if len(known) else ():
        # Where a long run has an earlier place, so have all its seeds.
        rows, key = part.keys(n, blocks, None if seeds is None else runs_of(seeds, n - SEED_WORDS + 1))
        likely = maybe[key & np.uint64(0xFFFFFF)]
        rows, key = rows[likely], key[likely]
        place = np.minimum(np.searchsorted(known, key), len(known) - 1)
        met = (known[place] == key) & (source_id[place] < part.doc_id[rows])
        rows, place = rows[met], place[met]
        seeds = rows if seeds is None else seeds
        # A run of almost a whole passage is enough for a chain: it links its first seed and its last one.
        linked += [(rows + k, source_id[place], source_at[place] + k) for k in ({0, n - SEED_WORDS} if n == lengths[-1] else {0})]
    if not linked:
        return
    row, source, start = (np.concatenate(x) for x in zip(*linked, strict=True))
    order = np.lexsort((start, row, source, part.doc_id[row]))
    links = np.stack([part.doc_id[row], source, row, start])[:, order]
    links = links[:, np.r_[True, (np.diff(links) != 0).any(axis=0)][: len(row)]]
    ends = np.flatnonzero(np.r_[True, (np.diff(links[:2]) != 0).any(axis=0), True]) if links.size else links[0]
    found: dict[int, list] = {}
    for a, b in pairwise(ends):
        # One seed makes no chain, and neither do seeds over a fraction of a passage.
        if b - a > 1 and links[2, b - 1] - links[2, a] + SEED_WORDS >= min_words * LEAST_SPAN:
            doc_id, source_id = links[:2, a].tolist()
            some = covered_chains(part.at[links[2, a:b]], links[3, a:b])
            found.setdefault(doc_id, []).extend((source_id, r, n) for r, n in some if r[-1][0] + r[-1][2] - r[0][0] >= min_words * LEAST_SPAN)
    for doc_id, chains in found.items():
        for source_id, runs in needed_chains(chains, min_words, similarity):
            low = max(0, runs[0][1] - MARGIN) // PAGE * PAGE
            high = -(-(runs[-1][1] + runs[-1][2] + MARGIN) // PAGE) * PAGE
            yield doc_id, source_id, low, high, [x for run in runs for x in run]


def _with_chains(docs: DataFrame, how: str, min_words: int, similarity: float) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` as binary, others) with the column :data:`CHAINS`: each with the source's words around it."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    chains = materialize(_chained(texts, min_words, similarity))
    wanted = chains.groupBy("source_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_id, text, spans in zip(*(batch[c] for c in ("source_id", "text", "spans")), strict=True):
                words, spans = hash_words(text.as_py() or b"")[0].astype("<u4"), spans.as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([source_id.as_py()] * len(spans), pa.int64()),
                        *(pa.array([s[c] for s in spans], pa.int32()) for c in ("low", "high")),
                        pa.array([words[s["low"] : s["high"]].tobytes() for s in spans], pa.binary()),
                    ],
                    ["source_id", "low", "high", "words"],
                )

    # Ids can repeat in the input; one of the rows then stands for all.
    source = texts.join(wanted, texts.doc_id == wanted.source_id).select("source_id", "text", "spans")
    source = source.mapInArrow(fetch, "source_id long, low int, high int, words binary").dropDuplicates(["source_id", "low", "high"])
    found = chains.join(source, ["source_id", "low", "high"]).groupBy("doc_id")
    return docs.join(found.agg(F.collect_list(F.struct("source_id", "low", "runs", "words")).alias(CHAINS)), "doc_id", how)


def _repeats(text: bytes, chains: list[dict], min_words: int, similarity: float) -> list[dict]:
    """The repeated passages that a document's chains lead to."""
    words, starts, ends = hash_words(text)
    words, out = words.astype("<u4"), []
    left = []
    for c in chains:
        runs = [(a, s - c["low"], n) for a, s, n in zip(*(c["runs"][i::3] for i in range(3)), strict=True)]
        source = np.frombuffer(c["words"], "<u4")
        # A chain of another text with the same id can reach over the end.
        if runs[-1][0] + runs[-1][2] <= len(words) and runs[-1][1] + runs[-1][2] <= len(source):
            left.append((runs[0][0] - runs[-1][0] - runs[-1][2], c["source_id"], runs, c["low"], len(left), source))
    heapq.heapify(left)
    inside = lambda a, b: any(r["start_word"] <= a and b <= r["start_word"] + r["n_words"] for r in out)
    while left:  # the longest first
        _, source_id, runs, low, i, source = heapq.heappop(left)
        if inside(runs[0][0], runs[-1][0] + runs[-1][2]):
            continue
        at, length, source_at, edits = align(words, source, runs)
        if length >= min_words and edits <= (1 - similarity) * length:
            if not inside(at, at + length):
                where = int(starts[at]), int(ends[at + length - 1])
                out = [r for r in out if r["start_word"] < at or r["start_word"] + r["n_words"] > at + length]
                out.append(dict(zip(REPEAT_FIELDS, (at, length, *where, source_id, source_at + low, edits), strict=True)))
        elif length >= min_words and len(runs) > 1:
            # Too different as a whole; the parts beside the widest gap can still be repeats.
            cut = max(range(1, len(runs)), key=lambda k: max(runs[k][j] - runs[k - 1][j] - runs[k - 1][2] for j in (0, 1)))
            for part in (runs[:cut], runs[cut:]):
                heapq.heappush(left, (part[0][0] - part[-1][0] - part[-1][2], source_id, part, low, i, source))
    return out


REPEAT_FIELDS = ("start_word", "n_words", "start_byte", "end_byte", "source_id", "source_start_word", "differing_words")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document, one with a smaller ``doc_id``, has too.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored.
    At most ``1 - similarity`` of a passage's words differ from the source's.
    Returns one row per passage: ``doc_id``, where it is (``start_word``,
    ``n_words``, ``start_byte`` and ``end_byte`` in UTF-8), ``source_id``,
    ``source_start_word`` and ``differing_words``.  Passages may overlap when they
    come from several sources.  NULL and short texts have none, repetition inside
    one document is not reported, and rows that share an id count as one document;
    rows without an id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f, pa.int64()) for f in REPEAT_FIELDS]))
        for batch in batches:
            made = [_repeats(t.as_py() or b"", c.as_py(), min_words, similarity) for t, c in zip(batch["text"], batch[CHAINS], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(made, kind)], ["doc_id", "repeats"])

    fields = ", ".join(f"{f}: long" for f in REPEAT_FIELDS)
    found = _with_chains(docs, "inner", min_words, similarity).mapInArrow(find, f"doc_id long, repeats array<struct<{fields}>>")
    return found.select("doc_id", F.inline("repeats"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` without passages that an earlier document has too; the first occurrence stays.

    Documents of which nothing but white space is left are dropped.  All others
    are kept with all their columns, and those without repeated passages or without
    an id, NULL and empty texts among them, are unchanged.
    """
    columns = docs.columns
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("text", F.col("text").cast("binary"))

    def cut(text: bytes | None, chains: list[dict]) -> bytes | None:
        """What is left of a text; None if that is only white space."""
        at, kept = 0, []
        for start, end in sorted((r["start_byte"], r["end_byte"]) for r in _repeats(text or b"", chains, min_words, similarity)):
            kept.append(text[at : max(at, start)])
            at = max(at, end)
        left = b"".join([*kept, text[at:]]) if kept else text
        return left if not kept or left.strip() else None

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch[CHAINS], strict=True)
            texts = pa.array([cut(t.as_py(), c.as_py()) if c.is_valid else t.as_py() for t, c in rows], pa.binary())
            at = batch.schema.get_field_index("text")
            trimmed = batch.drop_columns([CHAINS]).set_column(at, "text", texts)
            yield trimmed.filter(pc.or_(texts.is_valid(), batch["text"].is_null()))

    trimmed = _with_chains(docs, "left", min_words, similarity)
    trimmed = trimmed.mapInArrow(trim, StructType([f for f in trimmed.schema if f.name != CHAINS]))
    return trimmed.withColumn("text", F.col("text").cast("string")).select(*columns)
