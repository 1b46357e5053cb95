import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def data_dir(spark, scratch):
    """A made-up corpus: toxic texts, copies, a passage that several texts share, texts without words."""
    rng = np.random.default_rng(0)
    words = lambda n: " ".join(f"w{'abcdefghij'[x % 10]}{x}" for x in rng.integers(0, 3000, n))
    passage, original = words(80), words(300)
    docs = [(i, words(60) + (" grobnik slurpod grobnik" if i % 5 == 0 else "")) for i in range(400)]
    docs += [(500 + i, original) for i in range(30)] + [(600 + i, f"{words(40)} {passage} {words(40)}") for i in range(10)]
    docs += [(700, None), (701, ""), (702, "lone"), (703, "lone")]
    rows = [(i, t, "en", "s", len(t) if t is not None else None) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_take_effect_in_turn(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    first = corpus_pipeline.drop_toxic(spark, docs, data_dir)
    assert {r.doc_id for r in first.select("doc_id").collect()} == {i for (i,) in docs.select("doc_id").collect() if i >= 400 or i % 5}
    second = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), data_dir)
    kept = {i for (i,) in docs.select("doc_id").collect()} - set(range(501, 530)) - {701, 703}
    assert sorted(r.doc_id for r in second.select("doc_id").collect()) == sorted(kept)
    third = corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    lengths = {r.doc_id: len(r.text.split()) for r in third.where("text is not null").collect()}
    assert lengths[600] == 160 and all(lengths[i] == 80 for i in range(601, 610))
    assert all(df.schema == docs.schema for df in (first, second, third))
    nothing = docs.limit(0)
    assert all(stage(spark, nothing, data_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_whole_run(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    ids = {p.doc_id for p in pieces}
    assert {1, 500, 600, 601, 700, 702} <= ids and not ids & {0, 5, 501, 529, 701, 703}
    assert all(len(p.ids) == 4 * p.length for p in pieces)
