"""Find credentials in a corpus and tell live-looking ones from copied examples.

Texts are scanned for assignments to password-like names, access key ids and long hex
strings, and for other long tokens that mix letters and digits. Each candidate's hash is
then counted over the whole corpus by repository and owner: a value found with several
owners is an example that people copy, one found with a single owner is likely live.
The ownership count decides which of the other tokens are reported.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
# Runs below the least length are dropped; a run holds no second match, so it can be part of the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3
SPAN = "array<struct<kind:int,start:int,end:int,secret:long>>"


def _random_looking(token: str) -> bool:
    if not (re.search("[0-9]", token) and re.search("[A-Za-z]", token)):
        return False
    share = [n / len(token) for n in Counter(token).values()]
    return -sum(p * log2(p) for p in share) >= 3.5


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, hash of the value) of every candidate, in code points."""
    found = [(0, m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if (at == len(known) or known[at][0] >= m.end()) and _random_looking(m[0]):
            found.append((3, m.start(), m.end(), m[0]))
    return [(kind, start, end, xxhash.xxh64_intdigest(value) - (1 << 63))
            for kind, start, end, value in sorted(found, key=lambda x: (x[1], x[0]))]


def _scan(batches):
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int64())]))
    names = ("kind", "start", "end", "secret")
    for batch in batches:
        spans = [[dict(zip(names, c)) for c in find_candidates(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("key", "owner", "repository")], pa.array(spans, kind)],
            ["key", "owner", "repository", "spans"])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str | None = None, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(key, secrets) for every row: its spans in order, with owners and repositories of each value.

    A repository belongs to one owner; without that column each row is its own. Spans of
    the first three kinds are always listed, ``token`` spans only if fewer than
    ``example_owners`` owners have the value. ``live`` says so for every span. Null texts
    are empty and a null owner is one owner. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = (
        docs.select(docs[key].cast("long").alias("key"), docs[owner].cast("string").alias("owner"),
                    docs[repository or key].cast("string").alias("repository"), docs[text].alias("text"))
        .mapInArrow(_scan, f"key long, owner string, repository string, spans {SPAN}")
        .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    spans = found.select("row", "owner", "repository", F.explode("spans").alias("s")).select("*", "s.*").drop("s")
    # Counted in steps, so a value that is copied everywhere is summed up before it is moved.
    held = (spans.select("secret", "owner", "repository").distinct()
            .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (spans.join(held, "secret").withColumn("live", F.col("owners") < example_owners)
              .where((F.col("kind") < 3) | F.col("live"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "kind", "end", "owners", "repositories", "live"))).alias("secrets")))
    return found.join(judged, "row", "left").select(
        F.col("key").alias(key),
        F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credential spans of every document, with counts by kind and of live-looking values."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
