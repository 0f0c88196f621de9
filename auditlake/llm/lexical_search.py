"""Rank all documents for a set of queries by weighted term matches, exactly.

Scores are sums of whole numbers, computed by dense matrix products: the terms of a few
hundred queries form a compact vocabulary, documents become rows of term impacts over it,
and one multiplication scores a tile of documents for all these queries. Products run in
float64. A vocabulary is cut so that no partial sum reaches 2^53, up to which float64 holds
every whole number, so the scores are exact and ties are real ties.

Each task keeps the best documents per query; a window over these picks the final ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.sources.tables import read_table

BEST = 50
# Documents and queries multiplied at a time.
TILE_DOCS, TILE_QUERIES = 1024, 256
# Text of queries held by every task at a time; more are answered in further passes.
QUERY_BYTES = 32 << 20
# Bytes of one text split into terms at a time.
PIECE_BYTES = 1 << 20
# An impact, 10^9 tf / (1000 tf + 20 m), is below this.
MOST_IMPACT = 10**6
EXACT = 1 << 53

# ASCII letters in lower case, digits and all bytes of other characters make up terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded length."""
    folded, at = (text or b"").translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def _counts(texts: pa.Array, vocabulary: dict[bytes, int]):
    """Terms per text, and (text, term, times) for the terms of ``vocabulary``."""
    total = np.zeros(len(texts), np.int64)
    codes = [np.zeros(0, np.int64)]
    for row, text in enumerate(texts.cast(pa.large_binary())):
        for terms in terms_of(text.as_py()):
            total[row] += len(terms)
            known = [vocabulary[t] for t in terms if t in vocabulary]
            codes.append(np.array(known, np.int64) + row * len(vocabulary))
    code, times = np.unique(np.concatenate(codes), return_counts=True)
    return total, code // max(len(vocabulary), 1), code % max(len(vocabulary), 1), times


def corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of ``vocabulary``."""
    def count(batches):
        held, filled, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            total, _, term, _ = _counts(batch.column("text"), vocabulary)
            held += np.bincount(term, minlength=len(vocabulary))
            filled, length = filled + int((total > 0).sum()), length + int(total.sum())
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(([-2, -1], found))), pa.array(np.concatenate(([filled, length], held[found])))],
            ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(sums["term"].to_pylist(), sums["n"].to_pylist()))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(vocabulary))], np.int64)


def term_weights(held: np.ndarray, filled: int) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) for each term."""
    return np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in held], np.int64)


def impacts(total: np.ndarray, row: np.ndarray, times: np.ndarray, filled: int, length: int) -> np.ndarray:
    """What each (text, term) adds per unit of weight: less in longer texts, levelling off with repeats."""
    m = np.array([50 + 50 * n * filled // max(length, 1) for n in total.tolist()], np.int64)
    return 10**9 * times // (1000 * times + 20 * m[row])


def query_tiles(queries: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first query, terms, query of each entry, place of its term in terms) per tile of queries."""
    tiles = []
    for at in range(0, len(queries), TILE_QUERIES):
        part = queries[at:at + TILE_QUERIES]
        terms, place = np.unique(np.concatenate(part), return_inverse=True)
        tiles.append((at, terms, np.repeat(np.arange(len(part)), [len(q) for q in part]), place))
    return tiles


def tile_scores(docs: int, row: np.ndarray, term: np.ndarray, impact: np.ndarray,
                tile: tuple, weight: np.ndarray) -> np.ndarray:
    """Scores of a tile of documents for a tile of queries, as whole numbers."""
    _, terms, query, place = tile
    column = np.searchsorted(terms, term).clip(max=len(terms) - 1)
    used = terms[column] == term
    row, column, impact = row[used], column[used], impact[used]
    scores = np.zeros((docs, int(query.max()) + 1), np.int64)
    width = max(1, (EXACT - 1) // (MOST_IMPACT * max(int(weight[terms].max()), 1)))
    for low in range(0, len(terms), width):
        high = min(low + width, len(terms))
        left, right = np.zeros((docs, high - low)), np.zeros((high - low, scores.shape[1]))
        inside = (column >= low) & (column < high)
        left[row[inside], column[inside] - low] = impact[inside]
        inside = (place >= low) & (place < high)
        right[place[inside] - low, query[inside]] = weight[terms[place[inside]]]
        scores += (left @ right).astype(np.int64)
    return scores


class Best:
    """The best documents of each query so far; equal scores go by key, null keys last."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.least = np.ones(queries, np.int64)  # scores below this are beaten
        self.found = np.zeros((4, 0), np.int64)  # query, score, key is null, key

    def add(self, first: int, scores: np.ndarray, null: np.ndarray, keys: np.ndarray) -> None:
        doc, query = np.nonzero(scores >= self.least[first:first + scores.shape[1]])
        if not len(doc):
            return
        new = np.stack((query + first, scores[doc, query], null[doc], keys[doc]))
        found = np.concatenate((self.found, new), axis=1)
        found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
        start = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - start
        last = place == self.most - 1
        self.least[found[0, last]] = found[1, last]
        self.found = found[:, place < self.most]


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
                   query: str = "item_id", query_text: str = "text", most: int = BEST) -> DataFrame:
    """(query, rank, key, score): the ``most`` highest-scoring rows of ``docs`` for each query.

    Terms are runs of letters, digits and non-ASCII characters, without the case of A-Z. Each
    distinct term of a query counts once, by its rarity in ``docs`` times its impact in the
    row. Only scores above 0 are ranked, so a query without terms, or with none that occur, has
    no rows. Equal scores go by key, null keys last. Null and blank texts hold no terms.
    Repeated rows of ``docs`` are ranked like any others; rows of ``queries`` with equal ids,
    null included, are one query with all their terms. Other columns are ignored.

    All tasks hold up to ``QUERY_BYTES`` of queries at a time; each further part of a larger
    set reads ``docs`` again.
    """
    spark = docs.sparkSession
    docs = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    asked = queries.select(queries[query].alias("query"), queries[query_text].alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    found = [_answer(spark, docs, asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part), most)
             for part in range(parts)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score"))


def _answer(spark: SparkSession, docs: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """The best rows of every task for the queries of one part."""
    given = asked.toArrow()
    vocabulary: dict[bytes, int] = {}
    terms: dict[object, set[int]] = {}
    for name, body in zip(given["query"].to_pylist(), given["text"].cast(pa.large_binary()).to_pylist()):
        own = terms.setdefault(name, set())
        for piece in terms_of(body):
            own.update(vocabulary.setdefault(t, len(vocabulary)) for t in piece)
    terms = {name: own for name, own in terms.items() if own}
    names = pa.array(list(terms), given.schema.field("query").type)
    filled, length, held = corpus_counts(docs, vocabulary)
    shared = spark.sparkContext.broadcast((
        vocabulary, term_weights(held, filled), query_tiles([np.array(sorted(own), np.int64) for own in terms.values()])))

    def score(batches):
        vocabulary, weight, tiles = shared.value
        best = Best(len(names), most)
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                total, row, term, times = _counts(part.column("text"), vocabulary)
                impact = impacts(total, row, times, filled, length)
                null = part.column("key").is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                keys = part.column("key").fill_null(0).to_numpy()
                for tile in tiles:
                    best.add(tile[0], tile_scores(len(part), row, term, impact, tile, weight), null, keys)
        query, value, null, key = best.found
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(query)), pa.array(key, mask=null.astype(bool)), pa.array(value)], ["query", "key", "score"])

    return docs.mapInArrow(score, f"query {asked.schema['query'].dataType.simpleString()}, key long, score long")


def ranked_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return best_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
