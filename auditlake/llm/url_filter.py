"""Judge URLs by rules and a host block list held in a cascade of Bloom filters.

A Bloom filter of the listed hosts lets some unlisted ones pass. The corpus's hosts are
all known, so exactly those go into a second filter; listed hosts that this one would
let pass go into a third, and so on until nobody passes wrongly. The cascade then answers
exactly for every host of the corpus, in a few bits per listed host and without a join.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.words import mix
from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

# (host, path) rules: the longest one that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Names known for spam, gambling and tracking; they move between domains, so any host with one counts.
BLOCKED_LABELS = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
# A cascade is sent to every task; larger ones are refused.
MOST_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ? or #, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def hosts_with_labels(pages: DataFrame, labels: tuple[str, ...], url: str = "url") -> DataFrame:
    """(host): the distinct hosts of all URLs that have one of the labels between their dots."""
    return (pages.select(host_of(pages[url]).alias("host")).distinct()
            .where(F.arrays_overlap(F.split("host", r"[.:]"), F.array(*[F.lit(name) for name in labels]))))


def host_keys(host: Column) -> Column:
    """Hashes of a host and of all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.xxhash64(
        F.array_join(F.slice(labels, i, F.size(labels)), ".")))


class BloomFilter:
    """Bits of one level; ``level`` makes its hash functions differ from the other levels'."""

    def __init__(self, level: int, bits: int, hashes: int, words: np.ndarray):
        self.level, self.bits, self.hashes, self.words = level, bits, hashes, words

    @staticmethod
    def spots(keys: np.ndarray, level: int, bits: int, hashes: int) -> list[np.ndarray]:
        first = mix(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        second = mix(first) | np.uint64(1)
        return [(first + np.uint64(k) * second) % np.uint64(bits) for k in range(hashes)]

    def passes(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for spot in self.spots(keys, self.level, self.bits, self.hashes):
            out &= (self.words[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63)) & np.uint64(1)) > 0
        return out


class FilterCascade:
    """Membership that is exact for all keys it was built over."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if the first level that turns it away is an even one, counted from 1."""
        listed = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for number, level in enumerate(self.levels, 1):
            left = left[level.passes(keys[left])]
            listed[left] = number % 2 == 1
        return listed

    @property
    def size_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)


def _passing(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def passed(batches):
        for batch in batches:
            yield batch.filter(pa.array(level.passes(batch.column("key").to_numpy())))

    return keys.mapInArrow(passed, "key long")


def _bloom_filter(keys: DataFrame, count: int, level: int, error: float, most_bytes: int) -> BloomFilter:
    bits = max(64, ceil(-count * log(error) / log(2) ** 2))
    if bits > 8 * most_bytes:
        raise ValueError(f"a filter of {count} hosts takes {bits // 8} bytes, more than {most_bytes}: join instead")
    hashes = max(1, round(bits / count * log(2)))

    def set_bits(batches):
        for batch in batches:
            spots = np.concatenate(BloomFilter.spots(batch.column("key").to_numpy(), level, bits, hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array((spots >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (spots & np.uint64(63))).view(np.int64))], ["word", "bits"])

    table = keys.mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(bits // 64 + 1, np.uint64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return BloomFilter(level, bits, hashes, words)


def build_cascade(listed: DataFrame, universe: DataFrame, error: float = 0.05,
                  most_bytes: int = MOST_BYTES) -> FilterCascade:
    """A cascade that tells ``listed`` keys from all others in ``universe`` (both: key long)."""
    checkpoint_root(listed.sparkSession)
    inside = listed.select("key").distinct().checkpoint()
    outside = universe.select("key").distinct().join(inside, "key", "left_anti").checkpoint()
    levels: list[BloomFilter] = []
    while count := inside.count():
        levels.append(_bloom_filter(inside, count, len(levels), error, most_bytes))
        # Whoever passes wrongly is what the next level holds, and the sides change places.
        inside, outside = _passing(outside, levels[-1]).checkpoint(), inside
    return FilterCascade(levels)


def judge_urls(pages: DataFrame, blocked: DataFrame, key: str = "page_id", url: str = "url",
               rules: dict[str, str] | None = None) -> DataFrame:
    """(key, host, path, rule, verdict) for every row; ``blocked`` holds hosts in ``host``.

    The longest fitting rule gives the verdict. Without one, a URL is blocked if its host
    or a domain above it is on the list. A null URL, or one without ``://``, has neither
    host nor path and is allowed. Null hosts on the list are ignored. Other columns are ignored.
    """
    parts = pages.select(pages[key].alias("key"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    universe = parts.select("host").distinct().select(F.explode(host_keys(F.col("host"))).alias("key"))
    listed = blocked.where("host is not null").select(F.xxhash64(F.translate("host", _UPPER, _LOWER)).alias("key"))
    cascade = build_cascade(listed, universe)

    def look_up(batches):
        for batch in batches:
            keys = batch.column("keys")
            hit = cascade.contains(keys.flatten().to_numpy())
            ends = np.concatenate(([0], np.cumsum(hit)))
            bounds = keys.offsets.to_numpy() - keys.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(ends[bounds[1:]] > ends[bounds[:-1]])],
                [*batch.schema.names[:-1], "listed"])

    kind = parts.schema["key"].dataType.simpleString()
    return (parts.withColumn("keys", host_keys(F.col("host")))
            .mapInArrow(look_up, f"key {kind}, host string, path string, listed boolean")
            .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
            .withColumn("verdict", _verdict(RULES if rules is None else rules))
            .select(F.col("key").alias(key), "host", "path", "rule", "verdict"))


def _verdict(rules: dict[str, str]) -> Column:
    out = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    for rule, verdict in rules.items():
        out = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(out)
    return out


def url_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, hosts_with_labels(pages, BLOCKED_LABELS))
