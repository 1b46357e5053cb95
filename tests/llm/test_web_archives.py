import hashlib
import os

import pytest
from zstandard import ZstdCompressor

from marquee.llm import web_archives

DATE = "2024-05-06T07:08:09Z"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def round_trip(spark, rows, path):
    web_archives.write_archives(pages(spark, rows), path, date=DATE)
    return web_archives.read_archives(spark, path).collect()


def expected(rows):
    largest = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(page_id, largest.get(html, page_id))
    for page_id, _, html in rows:
        payload, response = (html or "").encode(), largest.get(html, page_id)
        about = (len(payload), hashlib.sha1(payload).hexdigest())
        yield (page_id, *about, "response", None, payload) if page_id == response else (page_id, *about, "revisit", response, None)


def test_pages_come_back_and_copies_are_revisits(spark, scratch):
    # Made-up pages: copies around the size from which they are revisits, empty ones, bytes of other frames, repeated rows.
    long, just, short = "<p>é</p>" * 5000, "b" * 1000, "c" * 999
    htmls = [long, just, short, None, "", web_archives.EMPTY_FRAME.decode() * 200, "\r\n\r\nWARC/1.1\r\n" * 3] * 12
    rows = [(i * 7 % 84, f"http://h{i % 3}.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [rows[0], (500, None, "no url"), (501, "http://x.example/a b\r\nWARC-Type: x", "bad url"), (None, "u", just), (None, "u", "d" * 2000)]
    found = round_trip(spark, rows, scratch + "/archives")
    number = lambda record_id: int(record_id[10:-1] or -1) if record_id else None
    got = [(number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to), r.payload and bytes(r.payload)) for r in found]
    want = [(-1 if e[0] is None else e[0], *e[1:-1], e[-1] or None) for e in expected(rows)]
    assert sorted([(*g[:-1], g[-1] or None) for g in got], key=str) == sorted(want, key=str)
    assert {r.url for r in found if r.record_id == "<urn:page:501>"} == {"http://x.example/a%20b%0D%0AWARC-Type:%20x"}


def test_no_pages(spark, scratch):
    assert round_trip(spark, [], scratch + "/archives") == []


def archive(data, dictionary=b""):
    head = web_archives.DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary
    return (head if dictionary else b"") + data


def test_dictionaries_can_be_compressed(spark):
    rows = [(i, f"http://x.example/{i}", f"<html><body class='page'><p>{hashlib.sha1(str(i).encode()).hexdigest()}</p></body>" * 9) for i in range(300)]
    dictionary = web_archives.learn_dictionary(pages(spark, rows).selectExpr("page_id", "cast(html as binary) payload"), 300)
    assert dictionary
    packer = ZstdCompressor(dict_data=web_archives.ZstdCompressionDict(dictionary))
    records = [web_archives.make_record(i, url, html.encode(), None, DATE) for i, url, html in rows]
    frames = b"".join(packer.compress(r) for r in records)
    for stored in (dictionary, ZstdCompressor().compress(dictionary)):
        assert [r for _, r in web_archives.archive_frames(archive(frames, stored))] == records


@pytest.mark.parametrize(
    "old,new",
    [
        (b"WARC/1.1", b"WORC/1.1"), (b"WARC-Date", b"WARC-Dote"), (b"words", b"wards"), (b"words", b"word"),
        (b"WARC-Type: ", b"WARC-Type "),
    ],
)
def test_damaged_records_are_refused(old, new):
    record = web_archives.make_record(1, "http://x.example/", b"some words", None, DATE)
    assert web_archives.read_record(record)[3] == b"some words"
    with pytest.raises(ValueError):
        web_archives.read_record(record.replace(old, new))


def test_archives_cut_short_are_refused(spark, scratch):
    frame = ZstdCompressor().compress(web_archives.make_record(1, "http://x.example/", os.urandom(50_000), None, DATE))
    assert len(list(web_archives.archive_frames(frame * 3 + web_archives.EMPTY_FRAME))) == 3
    for damaged in (frame[:-5], frame + b"\0\0\0\0", frame + web_archives.EMPTY_FRAME[:4] + b"\x09\0\0\0"):
        with pytest.raises(ValueError):
            list(web_archives.archive_frames(damaged))
    with open(scratch + "/one.warc.zst", "wb") as file:
        file.write(frame[:-5])
    with pytest.raises(Exception, match="cut short"):
        web_archives.read_archives(spark, scratch).collect()
