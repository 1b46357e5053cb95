import numpy as np
import pytest
import xxhash

from marquee.llm import near_duplicates as nd


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(
        {i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "Él ÉL\x0bx\x1cy z w", "the same the same the same the same"])
def test_fingerprint_of_small_texts(text):
    assert nd.fingerprint(text.encode()) == plain_fingerprint(text)


def plain_components(prints, max_bits):
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    ordered = sorted(prints)
    for i, p in enumerate(ordered):
        for q in ordered[:i]:
            if (p ^ q).bit_count() <= max_bits:
                a, b = sorted((root(p), root(q)))
                label[b] = a
    return {p: root(p) for p in ordered}


def clustered(rng, centres, members, flips):
    """Invented fingerprints: crowds around random centres, and lone ones."""
    out = {int(x) for x in rng.integers(0, 2**63, 300)}
    for centre in rng.integers(0, 2**63, centres):
        for _ in range(members):
            x = int(centre)
            for bit in rng.integers(0, 64, rng.integers(0, flips + 1)):
                x ^= 1 << int(bit)
            out.add(x)
    return np.array(sorted(out), np.uint64)


@pytest.mark.parametrize("flips,block", [(2, 16), (6, 16), (3, 64), (5, 5000)])
def test_links_connect_what_all_pairs_connect(flips, block):
    prints = clustered(np.random.default_rng(flips), 6, 150, flips)
    one, other = nd.links_within(prints, 2, block=block)
    assert (np.bitwise_count(prints[:, None] ^ prints) <= 2).any()
    want = plain_components([int(p) for p in prints], 2)
    label = {int(p): int(p) for p in prints}
    for _ in range(len(prints)):
        before = dict(label)
        for a, b in zip(one, other, strict=True):
            low = min(label[int(a)], label[int(b)])
            label[int(a)] = label[int(b)] = low
        if label == before:
            break
    assert label == want


@pytest.mark.parametrize("shard_rows", [4, 200, 100_000])
def test_groups_across_shards(spark, shard_rows):
    from marquee.operators.components import component_of_linked

    prints = clustered(np.random.default_rng(3), 5, 120, 4)
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long").repartition(5)
    links = nd.near_fingerprints(df, 2, shard_rows=shard_rows)
    got = {r[0] % 2**64: r[1] for r in component_of_linked(links).collect()}
    groups = {}
    for p, c in plain_components([int(p) for p in prints], 2).items():
        groups.setdefault(c, set()).add(p)
    found = {}
    for p in map(int, prints):
        found.setdefault(got.get(p, p), set()).add(p)
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in groups.values()}


def test_documents(spark):
    # Invented texts: copies, a copy in other letter case and spacing, texts without words.
    base = " ".join(f"word{i}" for i in range(200))
    rows = [(5, base, 1), (3, base.upper().replace(" ", "\n"), 2), (9, base, 3), (8, None, 4), (7, "", 5), (2, " \t", 6),
            (4, "something else entirely here", 7), (4, "something else entirely here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = nd.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (3, 3), (4, 4), (4, 4), (5, 3), (7, 2), (8, 2), (9, 3)]
    by_id = {r.doc_id: r.fingerprint for r in got}
    assert by_id[8] == "0" * 16 and by_id[5] == f"{plain_fingerprint(base):016x}"
    assert nd.near_duplicate_groups(docs.limit(0)).collect() == []
