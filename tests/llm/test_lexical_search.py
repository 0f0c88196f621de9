"""Ranked search against scores computed term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from auditlake.llm import lexical_search
from auditlake.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank int"


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def ranked(docs, queries, most):
    """(query, key) lists by the definition, one term at a time."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    filled = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    asked = {}
    for query, text in queries:
        asked.setdefault(query, set()).update(terms(text))
    out = []
    for query, wanted in asked.items():
        scored = []
        for key, c in counts:
            m = 50 + 50 * sum(c.values()) * filled // max(length, 1)
            score = 0
            for t in wanted & set(c):
                held = sum(t in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        out += [(query, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "日本", "a_b", "x-1", "W3"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(1000 - i, docs[5][1]) for i in range(30)]  # ties
    docs += [(None, "w1 w2"), (None, None), (7, "w1"), (400, ""), (401, "  \x85"), (402, "w9 " * 400_000)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=6))) for i in range(20)]
    return docs, [*queries, (3, "w1 more words"), (None, "w2"), (None, "w5"), (50, ""), (51, None), (52, "unheard of")]


def test_ranks_equal_the_definition(spark, monkeypatch):
    docs, queries = made_up_rows()
    table = spark.createDataFrame([(k, t, "x", 0) for k, t in docs], SCHEMA).repartition(4)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    want = ranked(docs, queries, 10)
    assert sorted(map(tuple, best_documents(table, asked, most=10).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 100)  # several passes
    assert sorted(map(tuple, best_documents(table, asked, most=10).collect()), key=str) == want


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a", "x", 0)], SCHEMA)
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0


def test_sums_beyond_one_product_stay_exact(monkeypatch):
    rng = np.random.default_rng(2)
    weight = rng.integers(1, 30_000, 50)
    tile = lexical_search.query_tiles([np.arange(50), np.arange(0, 50, 3)])[0]
    row, term = np.repeat(np.arange(8), 50), np.tile(np.arange(50), 8)
    impact = rng.integers(1, 10**6, 400)
    want = [[int((impact[row == d] * weight * keep).sum()) for keep in (np.ones(50, int), np.arange(50) % 3 == 0)]
            for d in range(8)]
    monkeypatch.setattr(lexical_search, "EXACT", 10**11)  # a few terms per product
    assert lexical_search.tile_scores(8, row, term, impact, tile, weight).tolist() == want
