import numpy as np
import pytest

from marquee.llm import licenses
from marquee.llm.license_texts import NOTICES, statements
from marquee.llm.licenses import candidate_blocks, license_notices, notices


def found(text):
    return [(name, start + a, start + b, differing) for start, end in candidate_blocks(text) for name, a, b, _, differing, _ in notices(text[start:end])]


def test_every_known_wording_is_found_as_its_own_license():
    for name, wording in [*NOTICES.items(), *((f"{n} statement", w) for n, w in statements())]:
        got = found(f"Some text before.\n\n{wording}\n\nOther text after.".encode())
        assert [(n.removesuffix(" statement"), d) for n, _, _, d in got] == [(name.removesuffix(" statement"), 0)], wording


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0 statement"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0 statement"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0 statement"),
        ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0 statement"),
        ("Released under the Imaginary License.", None),
    ],
)
def test_short_statements(line, name):
    assert [n for n, *_ in found(line.encode())] == [name] * (name is not None)


def test_compression_chooses_between_similar_licenses(monkeypatch):
    lines = [b"Licensed under the GNU General Public License, version %d%s." % (n, later) for n in (2, 3) for later in (b"", b" or later")]
    chosen = [[f[0] for f in notices(line)] for line in lines]
    assert chosen == [[f"GPL-{n}.0{later} statement"] for n in (2, 3) for later in ("", "-or-later")]
    ranking = licenses.savings
    monkeypatch.setattr(licenses, "savings", lambda *a: tuple(-x for x in ranking(*a)))
    notices.cache_clear()
    changed = [[f[0] for f in notices(line)] for line in lines]
    notices.cache_clear()
    assert changed != chosen


def test_long_blocks_hide_no_notice():
    # Invented prose in which a cue word comes every few hundred words.
    rng = np.random.default_rng(0)
    prose = [f"{'licensee' if i % 90 == 0 else 'w' + str(x)}" for i, x in enumerate(rng.integers(0, 3000, 12_000))]
    for at in (300, 950, 5_700, 11_000):
        for name in ("MIT", "MIT statement"):
            text = " ".join([*prose[:at], NOTICES[name], *prose[at:]]).encode()
            assert [(n, d) for n, _, _, d in found(text)] == [(name, 0)]


def test_very_many_adjoining_notices():
    line = "Released under the MIT License.\n"
    assert [a for _, a, _, _ in found(line.encode() * 1500)] == [i * len(line) for i in range(1500)]


def test_notices_are_found_with_their_differences(spark):
    # Invented texts around real license wordings.
    filler = "\n".join(f"line {i} of some other text that says nothing" for i in range(30))
    changed = NOTICES["MIT"].replace("free of charge", "at no cost").replace("\n", " ")
    texts = {
        1: f"{filler}\nReleased under the MIT license.\n{filler}",
        2: f"Copyright 2020 Someone\n\n{NOTICES['BSD-3-Clause']}\n{filler}",
        3: f"é {changed}\n{filler}\nLicensed under the Apache License, Version 2.0.",
        4: f"{filler}\nThe driver lost her license and asked for permission.\n{filler}",
        5: "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
        6: "word " * 40_000 + NOTICES["GPL-2.0-or-later"] + " word" * 40_000,
        7: None,
        8: "",
        9: NOTICES["Apache-2.0"].replace("\n", "\n# "),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    got = {}
    for r in license_notices(docs).collect():
        got.setdefault(r.doc_id, []).append((r.license, r.differing_words))
        found = texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode().lower()
        assert found.split()[0].strip('"') == {"at": "permission"}.get(found.split()[0], NOTICES[r.license].lower().split()[0])
    assert got == {
        1: [("MIT statement", 0)],
        2: [("BSD-3-Clause", 0)],
        3: [("MIT", 3), ("Apache-2.0 statement", 0)],
        5: [("Apache-2.0 statement", 0), ("MIT statement", 0)],
        6: [("GPL-2.0-or-later", 0)],
        9: [("Apache-2.0", 0)],
    }
    assert license_notices(docs.limit(0)).collect() == []
