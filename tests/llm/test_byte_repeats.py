"""Repeated bytes against a table of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from auditlake.llm import byte_repeats
from auditlake.llm.byte_repeats import merge, pieces, remove_repeated_bytes, transform

SCHEMA = "doc_id long, text string, kept int"


def made_up_texts():
    """Invented prose with copies, near copies, a passage in many texts and self-repeating texts."""
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choices("abcdefg é\n", k=n))

    texts = [prose(rng.randint(0, 1500)) for _ in range(80)]
    passage = prose(500)
    for i in range(30):
        at = rng.randrange(len(texts[i]) + 1)
        texts += [texts[i], texts[i][:at] + "#" + texts[i][at:], prose(300) + passage + prose(300)]
    base = prose(1200)
    texts += [base[:at] + "*" + base[at:] for at in rng.sample(range(1200), 20)]
    return [*texts, None, "", "a" * 5000, "ab" * 1000 + "c", "x" * 399, "日本" * 300, prose(399), texts[0][:1] * 400,
            passage, passage[100:], prose(30_000) + passage]


def by_window_table(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for k in range(len(d) - length + 1):
            if times[d[k:k + length]] > 1:
                gone[k + 1:k + length + 1] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return out


@pytest.mark.parametrize("most_pieces", [1000, 1])
def test_removed_bytes_equal_a_table_of_all_windows(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(byte_repeats, "MOST_PIECES", most_pieces)  # with 1, all go by window hashes
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in remove_repeated_bytes(docs).collect())
    want = sorted((i if i % 9 else 0, *row) for i, row in enumerate(by_window_table(texts, 400)))
    assert got == want
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_pieces", [1000, 0])
def test_a_passage_that_only_overlaps_itself_is_removed(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(byte_repeats, "MOST_PIECES", most_pieces)
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choices("abcdefg ", k=n))

    # Made-up texts: one unit repeated over little more than a window, alone or inside other letters.
    texts = ["a" * 401, "a" * 400]
    for period in (2, 7, 60, 180, 368, 369, 370, 399, 400, 450):
        loop = (letters(period) * 300)[:period + 400 + rng.randint(0, 150)]
        texts += [loop, letters(600) + letters(period).join(["", "", ""]) + letters(90), letters(300) + loop[1:] + letters(500)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect())
    assert got == [(i, *row) for i, row in enumerate(by_window_table(texts, 400))]


def test_merged_transforms_find_what_a_count_finds():
    rng = random.Random(3)
    for length in (8, 13, 40):
        shared = bytes(rng.choices(b"ab", k=60))
        texts = [bytes(rng.choices(b"ab", k=rng.randint(50, 200))) + shared[rng.randrange(20):] + b"\xff" for _ in range(6)]
        times = Counter(t[k:k + length] for t in texts for k in range(len(t) - length))
        made = [transform(np.frombuffer(t, np.uint8)) for t in texts]
        repeated, follow = merge([m[0] for m in made], length)
        at = 0
        for t, (column, row) in zip(texts, made):
            for k in range(len(t) - length):
                assert repeated[at + row[k]] == (times[t[k:k + length]] > 1)
                assert follow[at + row[k]] == at + row[k + 1]
            at += len(column)


def test_pieces_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(byte_repeats, "SEGMENT", 700)
    texts = [(t or "").encode() for t in made_up_texts()[-40:]]
    bounds = np.cumsum([0, *map(len, texts)])
    found = Counter(k for part in pieces(np.frombuffer(b"".join(texts), np.uint8), bounds, 400, 32)
                    for first, last in zip(part.first, part.last) for k in range(first, last + 1))
    assert found == Counter(k for low, high in zip(bounds, bounds[1:]) for k in range(low, high - 399))
