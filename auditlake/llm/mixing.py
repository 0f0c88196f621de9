"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source. Each source gets a target, its share of everything by
weight, and so a repetition rate: target over size. A document is then emitted
floor(rate) times, plus once more if a seeded hash of its key falls below the rest of
the rate. The draw needs no shared state, so reruns agree and a lost task draws the same.

A source of few or very long documents can land far from its target by chance. So the
draws of several seeds are summed up beforehand, and each source uses the seed that comes
nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.ordering import with_global_position
from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Seeds that each source can choose from.
SEEDS = 32
# Sources whose targets are sent to every task, a few MB; more are joined by a shuffle.
MOST_SOURCES = 50_000


def word_count(text: str | Column) -> Column:
    """Number of words of a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn. All targets
    together make up all sizes. A target stops at ``max_repeats`` times its source's
    size; what it leaves is shared out again by weight until no target is above.
    """
    placed = with_global_position(sizes, [F.col("source").asc_nulls_last()], "_place")
    turn = ((F.col("_place") - 1) % len(weights) + 1).cast("int")
    table = placed.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("_weight"),
        (F.col("source_size") * float(max_repeats)).alias("_most")).checkpoint()
    # Every uncapped source gets the same amount per weight. Capping sources raises that
    # amount, which may cap more of them; the set of capped sources only grows.
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("_most") <= F.col("_weight") * level
        row = table.agg(
            F.coalesce(F.sum(F.when(full, F.col("_most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)),
            F.count(F.when(full, 1))).first()
        if row[2] == capped or row[1] == 0:
            break
        level, capped = max(level, (total - row[0]) / row[1]), row[2]
    return table.select("source", "source_size",
                        F.least(F.col("_most"), F.col("_weight") * level).alias("target"))


def _copies(rate: Column, seed: Column, key: Column) -> Column:
    """floor(rate), plus one with the probability that is left."""
    draw = F.pmod(F.xxhash64(seed, key), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _beside(sources: DataFrame) -> DataFrame:
    """One row per source, made ready to be joined to documents without moving these."""
    return F.broadcast(sources) if sources.limit(MOST_SOURCES + 1).count() <= MOST_SOURCES else sources


# Columns that the mix adds.
MADE = ("size", "source_size", "target", "copies")


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """(source, source_size, target, rate, seed), one row per source of ``sizes`` (key, source, size)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    taken = (sizes.alias("d").join(_beside(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .groupBy("t.source", "source_size", "target", "rate")
             .agg(*[F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k), F.col("key"))).alias(f"taken_{k}")
                    for k in range(seeds)]))
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed"))
        for k in range(seeds)]))
    return taken.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")).checkpoint()


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                seeds: int = SEEDS) -> DataFrame:
    """Every row with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    Sizes are words. All columns of ``docs`` are kept; columns of these four names are
    replaced. A null or blank text has size 0 and follows its source's rate; in a source
    without any words it is taken once. A null source is a source like any other. Rows
    with equal keys, null included, get equal draws within a source. An empty table gives
    an empty table.
    """
    checkpoint_root(docs.sparkSession)
    own = [c for c in docs.columns if c not in MADE]
    sizes = docs.select(docs[key].alias("key"), docs[source].alias("source"),
                        word_count(docs[text]).alias("size")).checkpoint()
    plan = source_plan(sizes, weights, max_repeats, seeds).select(
        *[F.col(c).alias(f"_mix_{c}") for c in ("source", "source_size", "target", "rate", "seed")])
    return docs.join(_beside(plan), docs[source].eqNullSafe(plan["_mix_source"])).select(
        *[docs[c] for c in own], word_count(docs[text]).alias("size"),
        F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
        _copies(F.col("_mix_rate"), F.col("_mix_seed"), docs[key]).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns only."""
    clashing = {c: f"_own_{c}" for c in docs.columns if c in MADE}
    return (mix_sources(docs.withColumnsRenamed(clashing), **options).where("copies > 0")
            .withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*[F.col(clashing.get(c, c)).alias(c) for c in docs.columns]))


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
