"""Subword encoding through a table of distinct words, and decoding through the vocabulary.

A corpus repeats its words far more often than it brings new ones.  Documents
are dealt into blocks of bounded size; each block names its distinct words,
every distinct word of the corpus is encoded once, and the ids return to the
blocks that asked, in the order in which these listed their words.  There they
are put in the words' places.  What travels is the compressed text and short
word lists, not a row per word.

Decoding looks every id up in the vocabulary, a table of fixed size that each
process holds.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import id_type, word_ids


def encode_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8_000_000,
    decode: bool = False,
) -> DataFrame:
    """The token ids of every whole text, without special tokens around it.

    ``tokenizer_json`` is the content of a tokenizer file whose tokenizer drops
    white space.  Returns ``doc_id, ids`` (little-endian unsigned 32-bit) for
    every row; a NULL text counts as empty and has no ids.  Repeated rows are
    encoded one by one; an empty table gives no rows.  ``block_bytes`` is the
    size of text that one task handles at a time.  With ``decode``, the ids' text is
    added as :func:`decode_documents` would, without another pass.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, dtype = 1 + size // block_bytes, id_type(len(pieces(tokenizer_json)))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            block = batch["block"].to_numpy()
            for b in np.unique(block):
                rows = pa.array(np.flatnonzero(block == b))
                texts = [t or b"" for t in batch["text"].take(rows).to_pylist()]
                doc_ids = batch["doc_id"].take(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b]),
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), doc_ids),
                        pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                        pa.array([squeeze.compress(b"".join(texts))]),
                    ],
                    ["block", "doc_ids", "sizes", "texts"],
                )

    def list_words(packs: pa.Table) -> pa.Table:
        squeeze = zstandard.ZstdCompressor(level=1)
        lists = _distinct_words(_texts(packs), blocks)
        words = [squeeze.compress(b" ".join(w)) for w in lists.values()]
        block = pa.array([packs["block"][0].as_py()] * len(lists), pa.int64())
        return pa.table({"block": block, "part": pa.array(list(lists), pa.int64()), "words": pa.array(words, pa.binary())})

    def encode_words(lists: pa.Table) -> pa.Table:
        words, squeeze, met, out = word_ids(tokenizer_json), zstandard.ZstdCompressor(level=1), {}, []
        for packed in lists["words"]:
            asked = zstandard.decompress(packed.as_py()).split(b" ")
            new = list(set(asked).difference(met))
            met.update(zip(new, words.of_words(new), strict=True))
            ids = [met[w] for w in asked]
            counts = np.fromiter(map(len, ids), "<u4", len(ids)) // words.dtype.itemsize
            out.append((squeeze.compress(counts.tobytes()), squeeze.compress(b"".join(ids))))
        counts, ids = (pa.array(x, pa.binary()) for x in zip(*out, strict=True))
        return pa.table({"block": lists["block"], "part": lists["part"], "counts": counts, "ids": ids})

    def put_in_place(packs: pa.Table, encoded: pa.Table) -> pa.Table:
        texts = _texts(packs)
        lists, of_word = _distinct_words(texts, blocks), {}
        for row in encoded.to_pylist():
            counts = np.frombuffer(zstandard.decompress(row["counts"]), "<u4")
            ids = np.frombuffer(zstandard.decompress(row["ids"]), dtype).astype("<u4").tobytes()
            ends = (4 * np.cumsum(counts)).tolist()
            words = lists.pop(row["part"])
            of_word.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))
        made = [b"".join(map(of_word.__getitem__, t.split())) for t in texts]
        doc_ids = pa.chunked_array([c.flatten() for c in packs["doc_ids"].chunks], packs.schema.field("doc_ids").type.value_type)
        columns = {"doc_id": doc_ids, "ids": pa.array(made, pa.binary())}
        return pa.table(columns | ({"text": decode_ids(columns["ids"], tokenizer_json)} if decode else {}))

    packs = docs.mapInArrow(pack, f"block long, doc_ids array<{kind}>, sizes array<int>, texts binary")
    encoded = (
        packs.groupBy("block")
        .applyInArrow(list_words, "block long, part long, words binary")
        .groupBy("part")
        .applyInArrow(encode_words, "block long, part long, counts binary, ids binary")
    )
    return packs.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        put_in_place, f"doc_id {kind}, ids binary" + ", text string" * decode
    )


def _texts(packs: pa.Table) -> list[bytes]:
    out = []
    for sizes, packed in zip(packs["sizes"].to_pylist(), packs["texts"], strict=True):
        text, at = zstandard.decompress(packed.as_py()), 0
        for size in sizes:
            out.append(text[at : at + size])
            at += size
    return out


def _distinct_words(texts: list[bytes], parts: int) -> dict[int, list[bytes]]:
    """The distinct words of the texts in sorted order, by the part of the word table that encodes them."""
    lists: dict[int, list[bytes]] = {}
    for word in sorted(set().union(*(t.split() for t in texts))):
        lists.setdefault(zlib.crc32(word) % parts, []).append(word)
    return lists


@lru_cache(maxsize=2)
def pieces(tokenizer_json: str) -> list[str | None]:
    """The vocabulary as a table from id to piece, special tokens included."""
    content = json.loads(tokenizer_json)
    if content.get("decoder"):
        raise ValueError("only tokenizers without a decoder, whose texts are their pieces with spaces between, are supported")
    by_id = {i: p for p, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    return [by_id.get(i) for i in range(max(by_id) + 1)]


def decode_ids(ids: pa.Array, tokenizer_json: str) -> pa.Array:
    """Join each row's ids with the vocabulary and the pieces with spaces."""
    table = pieces(tokenizer_json)
    return pa.array((" ".join(map(table.__getitem__, np.frombuffer(i.as_py(), "<u4").tolist())) for i in ids), pa.string())


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The text of every row's ``ids``: their pieces, special ones included, with a space between.

    Returns ``doc_id, ids, text``; no ids give an empty text.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            yield batch.append_column("text", decode_ids(batch["ids"], tokenizer_json))

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
