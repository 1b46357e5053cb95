import re
from itertools import permutations

from marquee.llm import filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(doc_id, text, smallest):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": smallest[text] < doc_id,
    }
    return {name for name, fails in tests.items() if fails}


def by_applying_every_order(rows, labels):
    """The same counts, by running the filters over the documents in each order."""
    smallest, out = {}, {}
    for doc_id, text, _ in sorted(rows):
        smallest.setdefault(text or "", doc_id)
    failed = {doc_id: failures(doc_id, text or "", smallest) for doc_id, text, _ in rows}
    for part in {source or "" for _, _, source in rows}:
        docs, removed_by = [i for i, _, source in rows if (source or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone, failing = [i for i in left if name in failed[i]], [i for i in docs if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                removed_by[name] += len(gone)
                only = sum(failed[i] == {name} for i in docs)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), only, *lost]
        for (of, order, step), counts in out.items():
            if of == part:
                counts.append(removed_by[order[step - 1]])
    return out


def test_counts_equal_those_of_applying_every_order(spark):
    # Made-up texts around each filter's limit, with copies across sources.
    various = " ".join(f"w{i}" for i in range(50))
    texts = [
        None, "", " \t\n\v\f\r ", "few words", various, various + " $", various.upper(), "same words " * 40, "A" * 3 + "é" * 57 + various,
        "x " * 30_000, various, various, "\x1c\x85 no space  " + various, "# HASH", various + " last\n", "\x0bfew words",
    ]
    rows = [(i, t, s) for i, t, s in zip(range(40), texts * 3, ["web", None, "books", "web", ""] * 8, strict=False)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 40, 2)}
    docs = spark.createDataFrame([(*r, 7, 7) for r in rows], "doc_id long, text string, source string, digest int, words int").repartition(5)
    labelled = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labelled).collect()
    assert len(found) == 3 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found} == by_applying_every_order(rows, labels)


def test_measures_of_a_text():
    text = "Émile  met\tÉmile & Bob\n".encode()
    assert dict(zip(filter_audit.MEASURES, filter_audit.measure(text), strict=True)) == {
        "words": 5, "distinct_words": 4, "capitals": 1, "characters": 23, "symbols": 1,
    }
    assert filter_audit.measure(b"") == (0, 0, 0, 0, 0)
    assert filter_audit.measure(b"\xff\x80 A")[:3] == (2, 2, 1)


def test_without_documents_there_are_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs, labels).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (9, "a")], "doc_id long, text string").withColumnRenamed("doc_id", "id")
    row = filter_audit.filter_interactions(docs.selectExpr("id as doc_id", "text", "1 as source"), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.part, row.kept, row.removed) == ("1", 3, 1)
