import numpy as np

from marquee.llm.toxicity import learn_toxicity, posterior_labels, with_toxicity


def invented(rng, n, error=0.0):
    """Made-up texts: toxic ones use a few made-up slurs, some of them with changing endings."""
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = [f"w{'abcdefghij'[x % 10]}{'klmnopqrst'[x // 10]}" for x in rng.integers(0, 100, 40)]
        if toxic:
            words[5:8] = rng.choice(["grobnik", "slurpod", f"vrakta{'abcdef'[i % 6]}{'ghijkl'[i // 6 % 6]}"], 3)
        rows.append((i, " ".join(words), toxic if rng.random() >= error else 1 - toxic, toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = invented(np.random.default_rng(0), 1500, error=0.03)
    docs = spark.createDataFrame([(i, t, -1.0) for i, t, _, _ in rows] + [(5000, None, 0.0), (5001, "", 0.0)], "doc_id long, text string, score double")
    labelled = spark.createDataFrame([(i, label) for i, _, label, _ in rows if i % 4] + [(5001, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in with_toxicity(docs, learn_toxicity(docs, labelled)).collect()}
    assert len(got) == len(rows) + 2 and all(0 <= s <= 1 for s in got.values())
    assert got[5000] == got[5001] < 0.3
    right = [(got[i] >= 0.3) == truth for i, _, _, truth in rows if i % 4 == 0]
    assert np.mean(right) > 0.98


def test_votes_correct_wrong_labels():
    rng = np.random.default_rng(1)
    truth = rng.random(2000) < 0.3
    votes = np.column_stack([(truth & (rng.random(2000) < 0.7)) | (rng.random(2000) < 0.02) for _ in range(8)]).astype(float)
    labels = np.where(rng.random(2000) < 0.05, ~truth, truth).astype(float)
    assert ((posterior_labels(votes, labels) > 0.5) == truth).mean() > 0.99 > (labels == truth).mean()


def test_without_examples_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    for labels, score in (([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)):
        labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert [r.score for r in with_toxicity(docs, learn_toxicity(docs, labelled)).collect()] == [score] * 2
    assert with_toxicity(docs.limit(0), learn_toxicity(docs.limit(0), labelled)).collect() == []


def test_bytes_that_are_no_text_get_a_score(spark):
    docs = spark.createDataFrame([(1, "plain words", "x"), (2, "dirt", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    odd = spark.sql("select 3L doc_id, cast(x'61ff62' as string) text, 'kept' score")
    row = with_toxicity(odd, model, "toxic score").selectExpr("*", "hex(text) bytes").drop("text").first()
    assert 0 <= row["toxic score"] <= 1 and (row.score, row.bytes) == ("kept", "61FF62")
