"""License notices in documents, found by conditional compression.

The text around words that such notices use forms candidate blocks, which are read
in overlapping windows.  Where a window shares words with a license, a stretch as long
as its wording is compressed alone and with the wording as a raw dictionary.  The
licenses are ranked by the bytes that this saves, less those that the wording still
takes with the stretch at hand, so that a longer license doesn't win by words that aren't
there.  In that order they are confirmed by comparing word by word, with few exact
differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.license_texts import NOTICES, statements

CUES = (b"licen", b"copyright", b"permission", b"warrant", b"redistribut", b"free software", b"public domain", b"released under", b"distributed under")
ANY_CUE = re.compile(b"|".join(CUES))
REACH = 1200  # bytes around a cue word that can belong to its notice
WORD = re.compile(rb"[^\W_]+(?:[.'][^\W_]+)*")
SPAN, OVERLAP = 1000, 400  # words of a window, and how many it shares with the next: more than any notice has
STATEMENT_WORDS = 20  # shorter wordings do little but name the license
SQUEEZE = zstandard.ZstdCompressionParameters.from_level(19, source_size=16_384)  # lower levels store short texts as they are
FIELDS = ("license", "start_byte", "end_byte", "saved_bytes", "differing_words", "differences")


def candidate_blocks(text: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches around cue words."""
    low = text.lower()
    if not any(cue in low for cue in CUES):
        return
    start = end = None
    for cue in ANY_CUE.finditer(low):
        if end is not None and cue.start() - REACH > end:
            yield start, end
            start = None
        start = max(0, cue.start() - REACH) if start is None else start
        end = min(len(text), cue.end() + REACH)
    yield start, end


class License(NamedTuple):
    name: str
    wording: list[bytes]
    fixed: frozenset[int]  # places of the words that name the license, which a notice must have
    runs: dict[tuple[bytes, ...], list[int]]  # where each run of a few words stands
    said: bytes  # the wording as one text
    compressor: zstandard.ZstdCompressor  # with the wording as its dictionary


@lru_cache(maxsize=1)
def _licenses() -> list[License]:
    out: dict[tuple[bytes, ...], License] = {}
    short = [(f"{name} statement", text) for name, text in statements()]
    for name, text in [*NOTICES.items(), *short]:
        said = WORD.findall(text.encode())
        wording = [w.lower() for w in said]
        named = range(1, len(said)) if len(said) < STATEMENT_WORDS else ()
        fixed = frozenset(i for i in named if said[i] != wording[i] or said[i][-1:].isdigit() or name.lower().startswith(said[i].decode()))
        n, runs = min(3, len(wording)), {}
        for i in range(len(wording) - n + 1):
            runs.setdefault(tuple(wording[i : i + n]), []).append(i)
        plain = b" ".join(wording)
        out.setdefault(tuple(wording), License(name, wording, fixed, runs, plain, _reader(plain)))
    return list(out.values())


def places(template: License, words: list[bytes]) -> Iterator[int]:
    """Where the wording may begin among the words: runs of words in common say so, and enough of the others are near."""
    wording, fixed, runs = template.wording, template.fixed, template.runs
    n, slack = min(3, len(wording)), len(wording) // 5
    for begin in sorted({j - i for j in range(len(words) - n + 1) for i in runs.get(tuple(words[j : j + n]), ())}):
        near = set(words[max(0, begin - slack) : max(0, begin + len(wording) + slack)])
        if sum(w not in near for w in wording) <= slack and all(wording[i] in near for i in fixed):
            yield begin


def _reader(text: bytes) -> zstandard.ZstdCompressor:
    """A compressor that has the text at hand."""
    return zstandard.ZstdCompressor(compression_params=SQUEEZE, dict_data=zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@lru_cache(maxsize=32)
def _stretch(text: bytes) -> tuple[int, zstandard.ZstdCompressor]:
    return len(zstandard.ZstdCompressor(compression_params=SQUEEZE).compress(text)), _reader(text)


def savings(template: License, stretch: bytes) -> tuple[int, int]:
    """Bytes that the wording saves in compressing the stretch: less those it takes itself with the stretch at hand, and in all."""
    alone, reader = _stretch(stretch)
    saved = alone - len(template.compressor.compress(stretch))
    return saved - len(reader.compress(template.said)), saved


def confirmed(template: License, words: list[bytes], begin: int) -> tuple[int, int, int, list[str]] | None:
    """Where exactly the wording stands near a place, how many words differ and how; None if too many do."""
    wording, fixed, slack = template.wording, template.fixed, len(template.wording) // 5
    low, high = max(0, begin - slack), max(0, min(len(words), begin + len(wording) + slack))
    steps = SequenceMatcher(None, wording, words[low:high], autojunk=False).get_opcodes()
    # Words before and after the notice are no difference.
    steps = steps[steps[0][0] == "insert" : len(steps) - (steps[-1][0] == "insert")]
    changed = [s for s in steps if s[0] != "equal"]
    differing = sum(max(b - a, d - c) for _, a, b, c, d in changed)
    renamed = any(not fixed.isdisjoint(range(a, b)) or (a == b and {a - 1, a} <= fixed) for _, a, b, _, _ in changed)
    if differing > slack or renamed:
        return None
    said = lambda w: b" ".join(w).decode("utf-8", "replace")
    changes = [f"{said(wording[a:b])} -> {said(words[low + c : low + d])}" for _, a, b, c, d in changed]
    return low + steps[0][3], low + steps[-1][4], differing, changes


def _best(found: list[tuple], n: int) -> list[tuple]:
    """Of notices that overlap, the one that helps compression most."""
    taken, out = bytearray(n), []
    for notice in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
        _, _, start, end, *_ = notice
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            out.append(notice)
    return sorted(out, key=lambda f: f[2])


def _in_window(words: list[bytes]) -> list[tuple]:
    """The notices among the words: bytes saved less those missing, bytes saved, start, end, name, differing words and differences."""
    known, ranked = set(words), []
    for template in _licenses():
        wording = template.wording
        if sum(w not in known for w in wording) > len(wording) // 5 or any(wording[i] not in known for i in template.fixed):
            continue
        for begin in places(template, words):
            gain, saved = savings(template, b" ".join(words[max(0, begin) : begin + len(wording)]))
            ranked.append((gain, saved, begin, template))
    taken, found = bytearray(len(words)), []
    for gain, saved, begin, template in sorted(ranked, key=lambda r: (-r[0], -r[1], -len(r[3].wording), r[2])):
        if all(taken[max(0, begin) : begin + len(template.wording)]):
            continue
        fit = confirmed(template, words, begin)
        if fit and not any(taken[fit[0] : fit[1]]):
            taken[fit[0] : fit[1]] = b"\1" * (fit[1] - fit[0])
            found.append((gain, saved, fit[0], fit[1], template.name, *fit[2:]))
    return sorted(found, key=lambda f: f[2])


@lru_cache(maxsize=10_000)
def notices(block: bytes) -> list[tuple]:
    """The notices in a block as tuples of :data:`FIELDS`."""
    low = block.lower()
    spots = [m.span() for m in WORD.finditer(low)]
    words = [low[a:b] for a, b in spots]
    found = []
    for first in range(0, max(1, len(words) - OVERLAP), SPAN - OVERLAP):
        parts = [(first, min(len(words), first + SPAN))]
        while parts:
            a, b = parts.pop()
            text = low[spots[a][0] : spots[b - 1][1]] if a < b else b""
            new = _in_window(words[a:b]) if any(cue in text for cue in CUES) else []
            found += [(score, saved, a + start, a + end, *more) for score, saved, start, end, *more in new]
            if new:  # what lies between can hold others, whose words the neighbours' were taken for
                parts += zip([a, *(a + f[3] for f in new)], [*(a + f[2] for f in new), b], strict=True)
    # A notice at the edge of one window stands whole in the next, where it saves more.
    return [(name, spots[start][0], spots[end - 1][1], saved, *more) for _, saved, start, end, name, *more in _best(found, len(words))]


def license_notices(docs: DataFrame) -> DataFrame:
    """The license notices in every whole text.

    Returns one row per notice: ``doc_id, license``, where it is in the UTF-8 text
    (``start_byte``, ``end_byte``), ``saved_bytes`` (how much shorter its words
    compress with the license's wording at hand), ``differing_words`` (at most a fifth) and
    ``differences``.  Letter case and punctuation don't count.  Texts without a
    notice, NULL and empty ones among them, give no rows; repeated rows give theirs
    again; other columns of ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, found = [], []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or b""
                for start, end in candidate_blocks(text):
                    for name, a, b, *more in notices(text[start:end]):
                        index.append(i)
                        found.append((name, start + a, start + b, *more))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()))
            columns = zip(*found, strict=True) if found else [()] * len(FIELDS)
            doc_id = batch["doc_id"].take(pa.array(index, pa.int64()))
            yield pa.RecordBatch.from_arrays([doc_id, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *FIELDS])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan,
        f"doc_id {kind}, license string, start_byte long, end_byte long, saved_bytes long, differing_words long, differences array<string>",
    )
