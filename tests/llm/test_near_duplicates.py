"""Components of linked texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from auditlake.llm import near_duplicates as n


@pytest.mark.parametrize("few_links", [n.FEW_LINKS, 0])
def test_components_are_named_by_their_least_id(spark, monkeypatch, few_links):
    monkeypatch.setattr(n, "FEW_LINKS", few_links)  # with 0, links are followed by joins
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1012), 12)
    links = [*zip(chain, chain[1:]), (7, 5), (5, 9), (9, 7), (20, 21), (21, 20)]
    got = {r.id: r.component for r in n._components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {**dict.fromkeys(chain, 1000), 5: 5, 7: 5, 9: 5, 20: 20, 21: 20}


def test_near_copies_are_joined_in_few_jobs(spark):
    """Each job leaves something in the driver's memory."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(30):  # made-up texts, each with copies that differ in a few words
        text = rng.choices(words, k=120)
        for _ in range(25):
            copy = list(text)
            copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    spark.sparkContext.setJobGroup("near copies", "count jobs")
    try:
        got = n.near_duplicates(docs).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(r.component_id == r.doc_id // 25 * 25 for r in got)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("near copies"))
    assert jobs < 150


def test_long_texts_that_share_a_passage_are_not_compared(spark, monkeypatch):
    """Only texts that may be similar travel to be compared, however long they are."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    passages = [rng.choices(words, k=800) for _ in range(6)]
    texts = []
    for k in range(12):  # made-up texts, two around each passage, with two copies each that differ in some words
        text = passages[k // 2] + rng.choices(words, k=1700)
        texts.append(text)
        for changes in (10, 50):
            copy = list(text)
            for at in rng.sample(range(2500), changes):
                copy[at] = rng.choice(words)
            texts.append(copy)
    compared, pairs_seen = n.compared, []

    def watched(docs, pairs, percent):
        pairs_seen.extend((r.a, r.b) for r in pairs.collect())
        return compared(docs, pairs, percent)

    monkeypatch.setattr(n, "compared", watched)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in n.near_duplicates(docs).collect()} == {i: i // 3 * 3 for i in range(36)}
    assert pairs_seen and all(a // 3 == b // 3 for a, b in pairs_seen)


def test_cells_of_large_similar_sets_differ_little():
    rng = np.random.default_rng(3)
    for size in (512, 700, 3000, 20000):
        for _ in range(50):
            members = np.unique(rng.integers(0, 1 << 52, size * 10 // 8, dtype=np.uint64))
            shared = rng.permutation(members)[:size]
            other = np.setdiff1d(members, shared)
            # Both hold the shared 80% of the union and half of the rest each.
            sets = [np.sort(np.concatenate((shared, other[k::2]))) for k in (0, 1)]
            cells = [n._cells(s, np.array([len(s)])) for s in sets]
            assert sum(int(x).bit_count() for x in (cells[0] ^ cells[1]).view(np.uint64)[0]) <= n.most_cells(80)
    assert 51 < n.most_cells(80) < 128
