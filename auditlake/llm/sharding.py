"""Cut a corpus into shards of equal size along its metadata, as a k-d tree.

The widest metadata dimension of a node is split at its weighted median, or at the
fraction that leaves each side its number of shards, until every shard is one leaf.
Rows of one shard are thus alike in their metadata, while all shards hold equally many
bytes. Rows with equal values are split by a hash of their key, so one source or one
length may hold any share of the rows.

A split point is found digit by digit: each pass sums sizes per node and digit and
descends into the digit that holds the wanted fraction. Rows never leave Spark; the
driver sees at most 4096 sums per node and keeps the tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

SHARDS = 24
# A place on a dimension is 18 bits of its value, then 18 bits of the row's hash.
DIGIT_BITS, DIGITS, VALUE_BITS = 12, 3, 18
SLOT_ROWS = 100_000


@dataclass
class Node:
    """A leaf (one shard), or a split of ``dimension`` at ``cut`` between two nodes."""

    first: int
    shards: int
    dimension: int | None = None
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None

    def column(self, places: list[Column], leaf=lambda node: node.first) -> Column:
        if self.low is None:
            return F.lit(leaf(self))
        return F.when(places[self.dimension] < self.cut, self.low.column(places, leaf)).otherwise(
            self.high.column(places, leaf))

    def leaves(self) -> list["Node"]:
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number; text in the order of its first six bytes, null lowest."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.coalesce(df[name].cast("double"), F.lit(float("-inf")))
    head = F.rpad(F.hex(F.substring(df[name].cast("string").cast("binary"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(float("-inf")))


def places(df: DataFrame, dimensions: tuple[str, ...], key: str) -> list[Column]:
    """Where each row lies on every dimension: value between least and greatest, then key hash."""
    numbers = [_number(df, d) for d in dimensions]
    ends = df.agg(*[f(F.when(F.abs(n) < float("inf"), n)) for n in numbers for f in (F.min, F.max)]).first()
    tie = F.pmod(F.xxhash64(df[key]), F.lit(1 << VALUE_BITS))
    found = []
    for i, number in enumerate(numbers):
        low, high = ends[2 * i], ends[2 * i + 1]
        scale = ((1 << VALUE_BITS) - 2) / (high - low) if low is not None and high > low else 0.0
        level = F.when(F.abs(number) < float("inf"), F.floor((number - (low or 0.0)) * scale) + 1).otherwise(0)
        found.append((level * (1 << VALUE_BITS) + tie).cast("long"))
    return found


def grow_tree(rows: DataFrame, n_dimensions: int, shards: int) -> Node:
    """Split (size, p0, p1, ...) into ``shards`` leaves with equal sums of ``size``."""
    spots = [F.col(f"p{i}") for i in range(n_dimensions)]
    root = Node(0, shards)
    while open_nodes := [n for n in root.leaves() if n.shards > 1]:
        at = rows.withColumn("node", root.column(spots)).where(
            F.col("node").isin([n.first for n in open_nodes]))
        spans = {r["node"]: r for r in at.groupBy("node").agg(
            F.sum("size").alias("size"),
            *[(F.shiftright(F.max(p), VALUE_BITS) - F.shiftright(F.min(p), VALUE_BITS)).alias(f"w{i}")
              for i, p in enumerate(spots)]).collect()}
        for node in open_nodes:
            span = spans.get(node.first)
            node.dimension = max(range(n_dimensions), key=lambda i: span[f"w{i}"] if span else 0)
        # Weight still to be passed on the way to the cut, and the digits found so far.
        want = {n.first: (spans[n.first]["size"] * (n.shards // 2) / n.shards if n.first in spans else 0)
                for n in open_nodes}
        prefix = {n.first: 0 for n in open_nodes}
        spot = F.lit(0).cast("long")
        for node in open_nodes:
            spot = F.when(F.col("node") == node.first, spots[node.dimension]).otherwise(spot)
        for digit in range(DIGITS):
            shift = DIGIT_BITS * (DIGITS - 1 - digit)
            known = F.lit(0).cast("long")
            for node, value in prefix.items():
                known = F.when(F.col("node") == node, F.lit(value)).otherwise(known)
            sums = (at.withColumn("spot", F.shiftright(spot, shift))
                    .where(F.shiftright("spot", DIGIT_BITS) == known)
                    .groupBy("node", "spot").agg(F.sum("size").alias("size")).orderBy("node", "spot").collect())
            last = {}
            for r in sums:
                if r["node"] in last and last[r["node"]][1]:
                    continue
                passed = want[r["node"]] < r["size"]
                last[r["node"]] = (r["spot"], passed)
                if not passed:
                    want[r["node"]] -= r["size"]
            for node, (value, passed) in last.items():
                prefix[node] = value if passed else value + 1
        for node in open_nodes:
            half = node.shards // 2
            node.cut = prefix[node.first]
            node.low, node.high = Node(node.first, half), Node(node.first + half, node.shards - half)
    return root


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    dimensions: tuple[str, ...] = ("source", "lang", "n_chars"),
                    shards: int | None = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """Add ``size`` (bytes of the text plus 8) and ``shard`` (from 0) to every row.

    Give the number of shards, or ``target_bytes`` for shards of about that size; some
    thousand shards are the most for one tree. The rows are not moved: write them with
    ``repartition("shard")`` or ``partitionBy("shard")``. Null texts are empty; null
    metadata comes before all values. Rows with equal keys and metadata stay together. An
    empty table gives an empty table. Columns named ``size`` or ``shard`` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("size", "shard")]
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long") + 8
    spots = places(docs, dimensions, key)
    rows = docs.select(size.alias("size"), *[p.alias(f"p{i}") for i, p in enumerate(spots)]).checkpoint()
    if target_bytes:
        shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    tree = grow_tree(rows, len(dimensions), shards)
    return docs.select(*[docs[c] for c in own], size.alias("size"), tree.column(spots).cast("int").alias("shard"))


def with_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, the row's place in its shard, from 0 without gaps.

    Each shard is numbered in parts by several tasks; one offset per part joins them up.
    """
    parts = 1 + sharded.count() // SLOT_ROWS
    dealt = sharded.withColumn("_part", F.pmod(F.xxhash64(key, F.lit(1)), F.lit(parts)))
    offsets = dealt.groupBy("shard", "_part").agg(F.count("*").alias("_n")).select(
        "shard", "_part", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key)) - 1
    return (dealt.withColumn("slot", place).join(offsets, ["shard", "_part"])
            .withColumn("slot", (F.col("slot") + F.col("_before")).cast("long")).drop("_part", "_before"))


def corpus_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with a checksum of its text."""
    docs = read_table(spark, source_dir, "documents")
    narrow = shard_documents(docs).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard")
    return with_slots(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
