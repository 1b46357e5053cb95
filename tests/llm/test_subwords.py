import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.jobs import vocabulary
from marquee.llm.subwords import decode_documents, encode_documents


@pytest.mark.parametrize("block_bytes", [500, 10_000_000])
def test_round_trip_equals_the_tokenizers_own(spark, block_bytes):
    content = vocabulary(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(content)
    # Invented texts: odd white space, accents, a special token's name, a long text, copies.
    texts = ["Some plain words, and some.", None, "", " \n\t", "É é\x1cz it's<|endoftext|>", "\x85   ", "long " * 5000, *["copy of this"] * 40]
    rows = [(i, t, f"x{i}") for i, t in enumerate(texts)] + [(3, texts[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    encoded = encode_documents(docs, content, block_bytes=block_bytes, decode=True)
    got = decode_documents(encoded, content).collect()
    assert sorted(encoded.collect()) == sorted(got)
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), content).collect() == []
