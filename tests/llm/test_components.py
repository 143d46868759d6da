"""Groups of links; all links are made up for the tests."""

import random

import plain
from riskframe.llm import components as module
from riskframe.llm.components import components


def labels(spark, links, parts=8):
    table = spark.createDataFrame(links, "a long, b long").repartition(parts)
    return {r.id: r.component for r in components(table).collect()}


def test_groups_equal_plain_version(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000, 1000 + i) for i in range(1, 60)] + [(2000 + i, 1999) for i in range(1, 60)] + [(5, 5)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert labels(spark, links) == {n: g for n, g in plain.groups_of_links(nodes | {5}, links).items() if n in nodes}
    assert labels(spark, []) == {}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    saved = module.saved
    monkeypatch.setattr(module, "saved", lambda df, name: rounds.append(name) or saved(df, name))
    monkeypatch.setattr(module, "_thinned", lambda batches: batches)  # no help from links that happen to lie together
    rng = random.Random(7)
    ids = sorted(rng.sample(range(10**9), 10_001))
    assert labels(spark, list(zip(ids, ids[1:]))) == dict.fromkeys(ids, ids[0])
    assert rounds.count("step") < 30
