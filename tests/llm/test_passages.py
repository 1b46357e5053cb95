import numpy as np
import pytest

from marquee.llm import passages


def invented(rng, n):
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def test_word_hashes_tell_words_apart():
    text = " the The\tcat\x0bTHE  cats a\x00 a é".encode()
    hashes, starts, ends = passages.hash_words(text)
    assert [text[a:b].decode() for a, b in zip(starts, ends, strict=True)] == ["the", "The", "cat", "THE", "cats", "a\x00", "a", "é"]
    assert len(set(hashes.tolist())) == 6 and hashes[0] == hashes[1] == hashes[3]
    assert len(passages.hash_words(b"")[0]) == len(passages.hash_words(b" \n")[0]) == 0


def best_chain_score(runs):
    """By trying all predecessors."""
    score = []
    for i, (a, s, n) in enumerate(runs):
        gains = [
            score[j] - passages.GAP_COST * (a - b - m + s - t - m)
            for j, (b, t, m) in enumerate(runs[:i])
            if b + m <= a and t + m <= s and max(a - b - m, s - t - m) <= passages.MAX_GAP
        ]
        score.append(n + max([0, *gains]))
    return max(score)


@pytest.mark.parametrize("seed", range(6))
def test_chain_scores_as_high_as_trying_all(seed):
    rng = np.random.default_rng(seed)
    at = np.cumsum(rng.integers(5, 12, 40))
    source_at = np.maximum(0, at + rng.choice([0, 0, 0, 2, 9, -3], 40).cumsum())
    found = passages.chain(at, source_at)
    score = lambda runs: sum(n for _, _, n in runs) - passages.GAP_COST * sum(
        a2 - a - n + s2 - s - n for (a, s, n), (a2, s2, _) in zip(runs, runs[1:], strict=False)
    )
    singles = sorted({r for runs in passages.chain(np.repeat(at, 2), np.repeat(source_at, 2)) for r in runs})
    assert max(map(score, found)) == pytest.approx(best_chain_score(singles))


def corpus():
    """Invented documents: a passage many share, fuzzy copies, moved parts, short shared lines, lone texts."""
    rng = np.random.default_rng(0)
    shared, line, whole = invented(rng, 60), invented(rng, 20), invented(rng, 300)
    rows, want = [], {}
    for i in range(30):
        own, at = invented(rng, 200), int(rng.integers(10, 190))
        rows.append((i, own[:at] + shared + own[at:]))
        want[i] = (at, 60)
    changed = shared[:25] + ["changed"] + shared[26:40] + ["put", "in"] + shared[40:]
    rows.append((40, invented(rng, 80) + changed + invented(rng, 80)))
    rows += [(50 + i, invented(rng, 100) + line + invented(rng, 100)) for i in range(20)]
    rows += [(80, whole), (81, whole), (82, whole[150:] + whole[:150]), (83, whole[:100] + ["x"] + whole[100:])]
    del want[0]
    return rows, want


def test_passages_are_found(spark):
    rows, want = corpus()
    data = [(i, " ".join(w), "s") for i, w in rows] + [(90, None, None), (91, "", "s"), (92, "few words", "s"), (93, " \n ", "s")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source_id string").repartition(5)
    got = {}
    for r in passages.repeated_passages(docs).collect():
        text = dict((i, t) for i, t, _ in data)
        found = text[r.doc_id].encode()[r.start_byte : r.end_byte].decode().split()
        assert found == text[r.doc_id].split()[r.start_word : r.start_word + r.n_words]
        got.setdefault(r.doc_id, []).append((r.start_word, r.n_words, r.source_id, r.differing_words))
    assert {i: g[0][:2] for i, g in got.items() if i < 40} == want
    assert all(g == [(*want[i], 0, 0)] for i, g in got.items() if i < 40)
    assert got[40] == [(80, 62, 0, 3)]
    assert got[81] == [(0, 300, 80, 0)] and sorted(g[:2] for g in got[82]) == [(0, 150), (150, 150)]
    assert got[83] == [(0, 301, 80, 1)]
    assert set(got) == {*want, 40, 81, 82, 83}

    kept = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert set(kept) == {i for i, *_ in data} - {81, 82, 83}
    words = dict(rows)
    assert kept[7].text.split() == words[7][: want[7][0]] + words[7][want[7][0] + 60 :]
    for i, text, source in data:
        if i not in got:
            assert (kept[i].text, kept[i].source_id) == (text, source)


def test_tables_without_repeats(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string")
    for df, n in ((docs, 2), (docs.limit(0), 0)):
        assert passages.repeated_passages(df).collect() == []
        assert passages.remove_repeated_passages(df).count() == n


def test_ids_that_are_missing_or_shared_by_different_texts(spark):
    long = " ".join(invented(np.random.default_rng(1), 120))
    data = [(1, long), (2, long), (2, "short"), (2, None), (None, long), (None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    assert {(r.doc_id, r.n_words) for r in passages.repeated_passages(docs).collect()} == {(2, 120)}
    left = [(r.doc_id, r.text) for r in passages.remove_repeated_passages(docs).collect()]
    assert sorted(left, key=str) == sorted([d for d in data if d != (2, long)], key=str)


def found_in(spark, rows):
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    return {(r.doc_id, r.source_id): r for r in passages.repeated_passages(docs).collect()}


def test_passage_whose_phrases_occur_singly_in_earlier_documents(spark):
    # Invented words; every phrase of the passage stands in some earlier document of its own.
    rng = np.random.default_rng(2)
    passage = invented(rng, 60)
    rows = [(i, passage[i : i + 5]) for i in range(56)]
    rows += [(i, invented(rng, 50) + passage + invented(rng, 50)) for i in (100, 200)]
    assert {k: (r.start_word, r.n_words) for k, r in found_in(spark, rows).items()} == {(200, 100): (50, 60)}


def test_exact_repeat_inside_a_chain_that_differs_too_much(spark):
    # Invented words: a passage, its revision with another middle, and a copy of the revision's inner part.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(0, 90, 3):
        head, middle, tail, other = (invented(rng, n) for n in (32, 26, 32, 26))
        rows += [(i, head + middle + tail), (i + 1, invented(rng, 9) + head[4:] + other + tail[:-4]), (i + 2, head + other + tail)]
    got = found_in(spark, rows)
    assert all((i + 2, i + 1) in got and got[i + 2, i + 1].n_words >= 82 for i in range(0, 90, 3))


def test_passages_with_many_changed_words(spark):
    # Invented words; of each passage a tenth to almost a fifth is replaced.
    rng = np.random.default_rng(4)
    rows, n = [], 200
    for share in (0.1, 0.15, 0.18):
        for _ in range(n):
            passage = invented(rng, 100)
            copy = list(passage)
            for i in rng.choice(100, int(100 * share), replace=False):
                copy[i] = "changed"
            i = len(rows)
            rows += [(i, invented(rng, 30) + passage + invented(rng, 30)), (i + 1, invented(rng, 30) + copy + invented(rng, 30))]
    got = [i for i, _ in found_in(spark, rows)]
    recall = [sum(2 * n * k <= i < 2 * n * (k + 1) for i in set(got)) / n for k in range(3)]
    assert recall[0] >= 0.99 and recall[1] >= 0.97 and recall[2] >= 0.9, recall


def test_run_hashes():
    words = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint64)
    for n in (1, 5, 10, 50):
        hashes, runs = passages.run_hashes(words, n), [tuple(words[i : i + n]) for i in range(400 - n + 1)]
        assert len(set(zip(runs, hashes, strict=False))) == len(set(runs)) == len(set(hashes[: len(runs)].tolist()))
    assert passages.run_lengths(50) == [5, 10, 20, 43] and passages.run_lengths(5) == [5]


def test_long_texts_hash_alike_in_parts():
    text = b"some words " * 300_000
    hashes, starts, ends = passages.hash_words(text)
    assert len(hashes) == 600_000 and len(set(hashes.tolist())) == 2
    assert (starts[-1], ends[-1]) == (len(text) - 6, len(text) - 1)


def test_passage_whose_runs_of_many_words_occur_singly_in_earlier_documents(spark):
    # Invented words; runs of eight and of twenty words of the passage each stand in an earlier document.
    rng = np.random.default_rng(6)
    passage = invented(rng, 60)
    rows = [(i, passage[i : i + 8]) for i in range(53)] + [(60 + i, passage[i : i + 20]) for i in range(41)]
    rows += [(i, invented(rng, 50) + passage + invented(rng, 50)) for i in (200, 300)]
    assert {k: (r.start_word, r.n_words) for k, r in found_in(spark, rows).items()} == {(300, 200): (50, 60)}


def test_exact_repeats_equal_those_of_comparing_all(spark, monkeypatch):
    # Invented words from a small vocabulary, in several slices; documents are mixed from common passages.
    monkeypatch.setattr(passages, "SLICE_BYTES", 20_000)
    rng = np.random.default_rng(7)
    common = [invented(rng, n) for n in rng.integers(20, 90, 12)]
    rows = [(int(i), sum((common[k] if rng.random() < 0.5 else invented(rng, 30) for k in rng.integers(0, 12, 4)), [])) for i in rng.permutation(150)]
    seen, repeated = {}, {}
    for i, words in sorted(rows):
        runs = [tuple(words[a : a + 50]) for a in range(len(words) - 49)]
        repeated[i] = {a + k for a, run in enumerate(runs) if seen.get(run, i) < i for k in range(50)}
        for run in runs:
            seen.setdefault(run, i)
    found = {i: set() for i, _ in rows}
    for (i, _), r in ((k, r) for k, r in found_in(spark, rows).items()):
        found[i] |= set(range(r.start_word, r.start_word + r.n_words))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    for r in passages.repeated_passages(docs).collect():
        found[r.doc_id] |= set(range(r.start_word, r.start_word + r.n_words))
    assert any(repeated.values()) and all(repeated[i] <= found[i] for i in repeated)


def test_every_window_has_a_chosen_run():
    hashes = np.random.default_rng(1).integers(0, 1000, 300).astype(np.uint64)
    chosen = np.flatnonzero(passages.smallest_of_windows(hashes))
    windows = [hashes[i : i + passages.WINDOW] for i in range(300 - passages.WINDOW + 1)]
    assert set(chosen) >= {i + int(w.argmin()) for i, w in enumerate(windows)} and len(chosen) < 100
