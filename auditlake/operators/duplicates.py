"""Duplicate handling for rows without a key.

Legacy audit rows carry no event id, so copies are recognised by their values.
Every operator here starts from one aggregation, the number of copies of each
distinct row, which Spark computes partially on each task before the shuffle;
a group with millions of identical copies therefore costs no more shuffle than a
group of two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.text import collation_key

COPIES = "_copies"

# Copies of one group are generated in chunks of at most this many rows, so no
# array or task has to hold a whole group of identical rows.
COPY_CHUNK = 100_000


def count_copies(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``keys`` (all columns by default, NULL equal to NULL)
    with their number of copies."""
    keys = keys or df.columns
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COPIES))


def dedup_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``keys``, NULL equal to NULL.

    With all columns as keys this is the exact set of distinct rows; with fewer
    keys one of the rows of each group is kept.
    """
    keys = keys or df.columns
    if sorted(keys) == sorted(df.columns):
        return df.distinct()
    return df.dropDuplicates(keys)


def expand_copies(groups: DataFrame, first: int, out: str) -> DataFrame:
    """One row per number ``first``..n of each group with count n in ``_copies``.

    Numbers are generated in two steps: first one row per chunk of COPY_CHUNK
    numbers, spread over tasks, then the numbers of each chunk; a group of a
    billion copies is expanded by many tasks, each holding one chunk at a time.
    """
    cols = [c for c in groups.columns if c != COPIES]
    last = F.col(COPIES).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"),
                        F.floor((last - F.lit(first)) / F.lit(COPY_CHUNK)).cast("long"))
    per_chunk = (
        groups.where(last >= F.lit(first))
        .select(*cols, COPIES, F.explode(chunks).alias("_chunk"))
        .repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    )
    lo = F.lit(first) + F.col("_chunk") * F.lit(COPY_CHUNK)
    hi = F.least(last, lo + F.lit(COPY_CHUNK - 1))
    return per_chunk.select(*cols, F.explode(F.sequence(lo, hi)).alias(out))


def number_duplicates(df: DataFrame, row_num: str = "RowNum") -> DataFrame:
    """Every row once, numbered 1..n within its group of n identical rows.

    Identical rows are indistinguishable, so the numbering is generated from the
    group count instead of sorting each group.
    """
    return expand_copies(count_copies(df), 1, row_num)


def surplus_rows(df: DataFrame) -> DataFrame:
    """n - 1 copies of each group of n identical rows; the rows a cleanup removes."""
    return expand_copies(count_copies(df), 2, "_n").drop("_n")


def _match(left: DataFrame, right: DataFrame, columns: list[str], null_safe: bool) -> Column:
    conds = [
        left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c] for c in columns
    ]
    return reduce(lambda a, b: a & b, conds)


def match_duplicate_rows(df: DataFrame, match_on: list[str], keys: list[str] | None = None,
                         null_safe: bool = False) -> DataFrame:
    """Every row (repeats kept) equal on ``match_on`` to some surplus row, where
    surplus rows are the copies beyond the first within groups equal on ``keys``.

    With plain equality (null_safe=False) a NULL never matches, as in SQL.
    """
    keys = keys or df.columns
    surplus = (
        count_copies(df, keys).where(F.col(COPIES) > 1).select(*match_on).distinct()
    )
    if not null_safe:
        surplus = surplus.dropna(subset=match_on)
    left = df.alias("l")
    right = surplus.alias("r")
    return left.join(right, _match(left, right, match_on, null_safe), "left_semi")


def dedup_collated(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per class of rows equal up to letter case and trailing spaces.

    The survivor of each class is its smallest member in binary text order,
    column by column, NULL first.
    """
    columns = columns or df.columns
    keys = [collation_key(c).alias(f"_k{i}") for i, c in enumerate(columns)]
    survivor = F.min(F.struct(*[F.col(c) for c in columns])).alias("_survivor")
    return (
        df.groupBy(*keys).agg(survivor)
        .select(*[F.col(f"_survivor.{c}").alias(c) for c in columns])
    )
