import random

import pytest

from marquee.operators.components import component_of_linked


def plain(links):
    label = {}
    for a, b in links:
        label.setdefault(a, a), label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_label_spreading(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(500, 560)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)] + [(7, 500), (500, 7)]
    links = [(a, b) for a, b in links if a != b]
    df = spark.createDataFrame([*links, (3, 3), (None, 4)], "a long, b long")
    got = component_of_linked(df).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component_id for r in got} == plain(links)
    assert component_of_linked(df.limit(0)).collect() == []


def test_an_unfinished_result_is_an_error(spark):
    chain = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(60)], "a string, b string")
    with pytest.raises(RuntimeError):
        component_of_linked(chain, max_rounds=1)
