import hashlib
import random
import re

from zstandard import ZstdDecompressor

from marquee.llm import infill

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def expected(doc_id, text):
    """The training text, worked out on the whole text."""
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draw = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in infill.MARKS) or draw[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draw[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if draw[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_units_and_can_be_restored(spark):
    # Made-up texts of letters, signs of one to four bytes and parts of marks; frames of 7 bytes cut runs and characters.
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "Bcd", " ", "\n", "é", "漢", "😀", "<", "P>", "<S", ">"], k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "x", "q" * 5000, "has <M> in it", "<P", "long words " * 9000]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text")]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, frames string")
    made = infill.fill_in_middle(infill.store_frames(docs, frame_bytes=7)).collect()
    read = ZstdDecompressor().decompress
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, b"".join(map(read, r.output)).decode()) for r in made]
    assert sorted(found, key=str) == sorted([(i, *expected(i, t)) for i, t in rows], key=str)
    restored = sorted((r.doc_id, b"".join(map(read, infill.original_order(r.output, r.form))).decode()) for r in made)
    assert restored == sorted((i, t or "") for i, t in rows)


def test_digests(spark):
    texts = {1: "Some words to fill in, and more.", 2: None, 4: "é" * 70000}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for row in infill.with_digests(infill.fill_in_middle(infill.store_frames(docs))).collect():
        output, original = expected(row.doc_id, texts[row.doc_id])[-1], texts[row.doc_id] or ""
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(original.encode()).hexdigest()


def test_bytes_that_are_no_text_and_rows_without_an_id(spark):
    docs = spark.sql("select cast(null as long) doc_id, cast(x'80ff41c3' as string) text union all select 5, cast(x'c3' as string)")
    made = infill.with_digests(infill.fill_in_middle(infill.store_frames(docs))).collect()
    assert {r.restored_sha256 for r in made} == {hashlib.sha256(t).hexdigest() for t in (b"\x80\xffA\xc3", b"\xc3")}
    assert infill.with_digests(infill.fill_in_middle(infill.store_frames(docs.limit(0)))).count() == 0
