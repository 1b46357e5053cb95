import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.words import word_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    with open(VOCABULARY, encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_in_single_steps(axes, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = packing.hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ids_equal_the_tokenizers_own(vocabulary):
    tokenizer, words = Tokenizer.from_str(vocabulary), word_ids(vocabulary)
    texts = ["", "Plain words, here.", "it's 2x<|endoftext|>y \x1c\x0b z é É İΣ", "á ́b 你好😀 ½²", "!'S <|start 'll"]
    for text, ids in zip(texts * 2, words.of_texts(t.encode() for t in texts * 2), strict=True):
        assert np.frombuffer(ids, words.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert words.short


def test_documents_are_packed_whole(spark, vocabulary):
    # Invented texts, among them a long one, copies, repeated rows and rows without text.
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 50, rng.integers(0, 60))) for _ in range(150)]
    rows = [*enumerate(texts), (200, "long text " * 3000), (201, None), (202, ""), *((300 + i, texts[3]) for i in range(80)), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, offset int").repartition(3)
    pieces = packing.pack_documents(docs, vocabulary, size=256).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    want = sorted((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows if i != 5)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    twice = by_doc.pop(5)
    assert sum(len(ids) for _, ids, _ in twice) == 2 * twice[0][2]
    got = []
    for i, parts in by_doc.items():
        ids = []
        for start, piece, total in sorted(parts):
            assert start == len(ids)
            ids += piece
        assert len(ids) == total
        got.append((i, *ids))
    assert sorted(got) == want
    for parts in by_sequence.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled == 256 or (filled < 256 and filled.bit_count() == 1)
    assert packing.pack_documents(docs.limit(0), vocabulary).collect() == []


def test_similar_documents_lie_near_each_other(spark, vocabulary):
    # Invented topics, each with its own words.
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"{'abcdefgh'[i % 8] * 3}{x}" for x in rng.integers(0, 30, 80))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary, size=1024).orderBy("sequence_id", "offset").collect()
    topics = [p.doc_id % 8 for p in pieces]
    assert np.mean([a == b for a, b in zip(topics, topics[1:], strict=False)]) > 0.6  # by chance: about one in eight
