"""Find documents that hold benchmark items, reworded or not, by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies counted over the
whole corpus. A randomised singular value decomposition finds the latent dimensions that
span them. Every run of corpus words is projected into this space, where a reworded
passage stays close to its source, and the closest items are its candidates. A candidate
counts as a leak only if the longest common subsequence of words covers enough of the
item and, where the benchmark has answers, enough of the item's answer.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.words import Words, chunks, find
from auditlake.sources.tables import read_table

RANK = 128
COSINE = 0.6
COVERAGE = 0.6
ANSWER_COVERAGE = 0.5
# Words that every item keeps for the search, its rarest ones.
LEAST_TERMS = 6
# Items go to every task. A benchmark with more text than this is searched for in parts.
PART_BYTES = 8 << 20
# Similarities of windows and items that a task holds at once.
MOST_SIMILARITIES = 1 << 22
# Terms whose sums travel in one row while the latent space is fitted.
TERM_BLOCK = 1024
# Windows are as long as the items they are compared with, in steps of a quarter.
SCALES = (8, 16, 32, 64, 128, 256)


def _lower_chunks(texts):
    """Chunks of words in lower case, of any script."""
    return chunks(pc.utf8_lower(texts))


def _vocabulary(items: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All distinct words of the items, and each item's words as places among them."""
    rows = [words.hash[words.first[i]:words.first[i + 1]]
            for _, _, words in _lower_chunks(pa.array(items, pa.string())) for i in range(len(words.count))]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *rows]))
    return terms, [np.searchsorted(terms, row) for row in rows]


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and how many documents there are."""
    def count(batches):
        total, rows = np.zeros(len(terms) + 1, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, _, words in _lower_chunks(batch.column("text")):
                word, term = find(words.hash, terms)
                seen = np.unique(words.text[word] * len(terms) + term) % max(len(terms), 1)
                total[:-1] += np.bincount(seen, minlength=len(terms))
        total[-1] = rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms) + 1, np.int64)
    total[table["term"].to_numpy()] = table["n"].to_numpy()
    return total[:-1], int(total[-1])


def latent_terms(spark: SparkSession, rows: list[np.ndarray], weight: np.ndarray,
                 rank: int = RANK, rounds: int = 3, seed: int = 7) -> np.ndarray:
    """Terms in latent dimensions: right singular vectors of the passages' TF-IDF matrix.

    Randomised subspace iteration: tasks multiply their passages with the current basis,
    Spark adds their products up by blocks of terms, and the sum is made orthogonal, a few
    times over.
    """
    rank = max(1, min(rank, len(rows)))
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(weight), min(rank + 8, len(weight)))))[0]
    passages = spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(rows)], "id long, terms array<long>").repartition(
            max(1, len(rows) // 2000))
    for _ in range(rounds):
        def multiply(batches, basis=basis):
            out = np.zeros_like(basis)
            for batch in batches:
                for terms in batch.column("terms"):
                    term, times = np.unique(np.asarray(terms.as_py(), np.int64), return_counts=True)
                    value = times * weight[term]
                    length = np.linalg.norm(value)
                    if length:
                        value = value / length
                        out[term] += np.outer(value, value @ basis[term])
            for first in range(0, len(out), TERM_BLOCK):
                block = out[first:first + TERM_BLOCK]
                if block.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([first]), pa.array([block.tobytes()], pa.binary())], ["first", "sums"])

        def add(table):
            # In a fixed order, so that reruns round alike.
            parts = sorted(table["sums"].to_pylist())
            total = sum(np.frombuffer(p, np.float64) for p in parts)
            return pa.table({"first": table["first"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

        schema = "first long, sums binary"
        products = np.zeros_like(basis)
        for row in passages.mapInArrow(multiply, schema).groupBy("first").applyInArrow(add, schema).toArrow().to_pylist():
            block = np.frombuffer(row["sums"], np.float64).reshape(-1, basis.shape[1])
            products[row["first"]:row["first"] + len(block)] = block
        basis, sizes, _ = np.linalg.svd(products, full_matrices=False)
    return basis[:, :rank] * (sizes[:rank] > 1e-9)


class Index:
    """Benchmark items in latent space, grouped by length, with their words for the final check."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, latent: np.ndarray, rows: list[np.ndarray]):
        self.terms, self.rows = terms, rows
        self.weighted = (latent * idf[:, None]).astype(np.float32)
        self.rare = idf > 0
        vectors = np.stack([self.weighted[row].sum(0) for row in rows]) if rows else np.zeros((0, latent.shape[1]))
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        lengths = np.array([len(row) for row in rows])
        nearest = np.abs(np.log(np.maximum(lengths, 1)[:, None] / np.array(SCALES))).argmin(1)
        self.scales = [(size, np.flatnonzero((nearest == k) & (lengths > 0))) for k, size in enumerate(SCALES)]

    def candidates(self, words: Words, cosine: float) -> dict[tuple[int, int], list[int]]:
        """(text, item) with the first words of the windows that lie close to the item."""
        word, term = find(words.hash, self.terms)
        rare = self.rare[term]
        word, term = word[rare], term[rare]
        found: dict[tuple[int, int], list[int]] = {}
        if not len(word):
            return found
        sums = np.zeros((len(word) + 1, self.weighted.shape[1]), np.float64)
        np.cumsum(self.weighted[term], axis=0, out=sums[1:])
        for size, items in self.scales:
            if not len(items):
                continue
            # Windows begin every quarter of their length, at words counted from the text's first.
            step = max(1, size // 4)
            place = words.first[words.text[word]]
            start = np.unique(np.concatenate([
                np.maximum(place + (word - place) // step * step - back * step, place) for back in range(4)]))
            end = np.minimum(start + size, words.first[words.text[start] + 1])
            low, high = np.searchsorted(word, start), np.searchsorted(word, end)
            # A single word is no passage, unless items of this length have no more.
            full = high - low >= min(2, size // 8)
            start, low, high = start[full], low[full], high[full]
            vectors = sums[high] - sums[low]
            length = np.linalg.norm(vectors, axis=1)
            least = cosine * np.maximum(length, 1e-9)[:, None]
            at_once = max(1, MOST_SIMILARITIES // max(1, len(start)))
            for first in range(0, len(items), at_once):
                block = items[first:first + at_once]
                for at, item in zip(*np.nonzero(vectors @ self.vectors[block].T >= least)):
                    found.setdefault((int(words.text[start[at]]), int(block[item])), []).append(int(start[at]))
        return found


def common_subsequence(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which words of ``item`` are in one longest common subsequence with ``text``."""
    table = np.zeros((len(item) + 1, len(text) + 1), np.int32)
    for i, word in enumerate(item):
        table[i + 1, 1:] = np.maximum.accumulate(np.where(text == word, table[i, :-1] + 1, table[i, 1:]))
    used, i, j = np.zeros(len(item), bool), len(item), len(text)
    while i and j:
        if table[i, j] == table[i - 1, j]:
            i -= 1
        elif table[i, j] == table[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            used[i] = True
    return used


def passages(starts: list[int], length: int, first: int, last: int) -> list[tuple[int, int]]:
    """Stretches of a text around close windows, with room on either side; neighbours become one."""
    out: list[tuple[int, int]] = []
    for start in sorted(starts):
        begin, end = max(first, start - length), min(last, start + 2 * length)
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((begin, end))
    return out


def covered(passage: np.ndarray, item: np.ndarray, answer: np.ndarray) -> tuple[float, float | None]:
    """Shares of an item's and its answer's words that the passage has in their order; null without an answer."""
    return (float(common_subsequence(passage, item).mean()),
            float(common_subsequence(passage, answer).mean()) if len(answer) else None)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", answer: str | None = None,
               cosine: float = COSINE, coverage: float = COVERAGE,
               answer_coverage: float = ANSWER_COVERAGE, part_bytes: int = PART_BYTES) -> DataFrame:
    """(key, item, coverage, answer_coverage): rows that hold a benchmark item, one row per pair.

    ``coverage`` is the share of the item's words in a longest common subsequence with the
    passage. Items with words in the column ``answer`` also need ``answer_coverage`` of
    these in the same passage; for all others it is null and ``coverage`` decides alone.
    Of several such passages the one with the highest coverage is given. Case of A-Z
    does not matter. Null and blank texts hold nothing; null and blank items are not
    looked for; an empty benchmark finds nothing. Repeated rows give repeated results.
    A benchmark with more than ``part_bytes`` of text is split by item; each part is
    searched for in all documents.
    """
    docs = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    asked = benchmark.select(benchmark[item].cast("long").alias("item"), benchmark[item_text].alias("text"),
                             (benchmark[answer] if answer else F.lit(None).cast("string")).alias("answer")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    found = [_leaks_of(docs, asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part),
                       cosine, coverage, answer_coverage) for part in range(parts)]
    return reduce(DataFrame.union, found).withColumnsRenamed({"key": key, "item": item})


def _leaks_of(docs: DataFrame, asked: DataFrame, cosine: float, coverage: float,
              answer_coverage: float) -> DataFrame:
    """(key, item, coverage, answer_coverage) for items (item, text, answer) that fit into a task."""
    given = asked.distinct().orderBy("item", "text").collect()
    terms, rows = _vocabulary([r["text"] for r in given])
    answer_terms, answers = _vocabulary([r["answer"] or "" for r in given])
    answers = [answer_terms[row] for row in answers]
    ids = np.array([r["item"] if r["item"] is not None else -1 for r in given], np.int64)
    held, n_docs = document_frequencies(docs, terms)
    # Words that one document in a hundred holds hardly tell where a text is from. Items
    # without rarer ones keep those they have.
    telling = held * 100 <= n_docs
    for row in rows:
        telling[row[np.argsort(held[row])[:LEAST_TERMS]]] = True
    idf = np.where(telling, np.log((2 + n_docs) / (1 + held)), 0.0)
    index = Index(terms, idf, latent_terms(docs.sparkSession, rows, idf), rows)

    def search(batches):
        for batch in batches:
            leaks: dict[str, list] = {"row": [], "item": [], "coverage": [], "answer_coverage": []}
            for at, _, words in _lower_chunks(batch.column("text")):
                for (row, i), starts in index.candidates(words, cosine).items():
                    wanted = terms[index.rows[i]]
                    best = None
                    for begin, end in passages(starts, len(wanted), int(words.first[row]), int(words.first[row + 1])):
                        passage = words.hash[begin:end]
                        # No subsequence is longer than what the two have in common at all.
                        if np.isin(wanted, passage).mean() >= coverage:
                            shares = covered(passage, wanted, answers[i])
                            if (shares[0] >= coverage and (shares[1] is None or shares[1] >= answer_coverage)
                                    and (best is None or shares > best)):
                                best = shares
                    if best:
                        for name, value in zip(leaks, (row + at, int(ids[i]), *best)):
                            leaks[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(leaks["row"], pa.int64())), pa.array(leaks["item"], pa.int64()),
                 pa.array(leaks["coverage"], pa.float64()), pa.array(leaks["answer_coverage"], pa.float64())],
                ["key", "item", "coverage", "answer_coverage"])

    return docs.mapInArrow(search, "key long, item long, coverage double, answer_coverage double")


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
