"""Find all texts whose word 5-grams are similar: an exact Jaccard join by PartEnum signatures.

A text's set is its distinct runs of five words. Two sets link when they share at least
80% of their union, so they differ in at most ``d`` members, and ``d`` follows from their
sizes. Sets are compared within bands of similar size. A band divides the domain of all
5-grams into parts; a set's signatures are its contents in single parts. Two similar sets
agree on all but ``d`` parts, so any ``d + 1`` non-empty parts of one hold a part on which
both agree. If every set takes its first ``d + 1`` signatures in one order that all sets
share, two similar sets always have a signature in common. Signatures made up of common
5-grams come last. If two sets first agree there, everything before it differs, and that
alone is mostly too much for sets that share no more than a popular passage.

Sets that share a signature are compared on their whole texts, unless 512 bits kept of each
set show them to be too different: texts travel to be compared, these bits are few. Equal sets
are merged first. Each set then meets one of its partners, which mostly connects all that belong
together; only pairs that are still apart afterwards are compared as well. Members of a
large group are paired with a few others each, then with the group's centre. Their distances
from the centre rule out nearly all pairs that this leaves apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.packed import block_count, pack_planes, split_by_owner, unpack_planes
from auditlake.llm.words import Words, chunks, find, mix, run_hashes, run_starts
from auditlake.operators.graph import bipartite_components
from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
# Groups up to this size are paired directly; members of larger ones first meet a few others.
CROWD = 16
CROWD_PARTNERS = 3
# Most 5-grams that are told to all tasks as common (8 bytes each).
COMMON = 1 << 18
# Up to so many pairs (16 bytes each) are sent to all tasks; more are joined by shuffling.
MOST_PAIRS = 2_000_000
# Up to so many links (16 bytes each) are followed at once; more are followed by joins, round by round.
FEW_LINKS = 1 << 20
# Sets below this size use every 5-gram as a part of its own, and count members in their cells.
SMALL = 512
# A member of a set is kept as 52 bits of its hash below 12 bits for its text in a chunk.
BITS = np.uint64(52)
MEMBER = np.uint64((1 << 52) - 1)
# Sets and signatures travel under the lower 40 bits of their hashes. Where two share these, more pairs are compared.
SHORT = (1 << 40) - 1
CELLS = [f"cells_{k}" for k in range(8)]


def text_sets(words: Words, size: int = SHINGLE) -> np.ndarray:
    """Sorted (text, member) codes of the distinct word runs of each text in a chunk.

    A text with fewer words than ``size`` has one member, its whole sequence.
    """
    starts = run_starts(words.text, size)
    codes = [words.text[starts].astype(np.uint64) << BITS
             | run_hashes(words.hash, size)[starts] >> np.uint64(12)] if len(starts) else []
    for n in range(1, size):
        short = np.flatnonzero(words.count == n)
        if len(short):
            codes.append(short.astype(np.uint64) << BITS
                         | run_hashes(words.hash, n)[words.first[short]] >> np.uint64(12))
    if not codes:
        return np.zeros(0, np.uint64)
    codes = np.sort(np.concatenate(codes))
    return codes[np.concatenate(([True], codes[1:] != codes[:-1]))]


def _per_text(codes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and one hash for the whole set."""
    text = (codes >> BITS).astype(np.int64)
    size = np.bincount(text, minlength=texts)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes & MEMBER), dtype=np.uint64)))
    end = np.cumsum(size)
    return size, mix(sums[end] - sums[end - size] + size.astype(np.uint64))


def _cells(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One bit for each of 512 cells that the members of a text's set fall into, as 8 numbers.

    For a set below ``SMALL`` it says whether the cell holds an odd number of members. Every
    member by which two sets differ changes one cell, so sets differ in at least as many
    members as cells. In larger sets all cells would differ in half of the cases, however
    many members are shared; there it is a bit of the cell's least member. Two sets have the
    same least member as often as they share members.
    """
    cell = (codes >> BITS).astype(np.int64) * 512 + (codes & np.uint64(511)).astype(np.int64)
    odd = np.bincount(cell, minlength=len(size) * 512) & 1
    least = np.zeros(len(size) * 512, np.uint64)
    least[cell] = codes
    np.minimum.at(least, cell, codes)
    bits = np.where(np.repeat(size < SMALL, 512), odd, (least >> np.uint64(9) & np.uint64(1)).astype(np.int64))
    return np.packbits(bits.reshape(len(size), 512).astype(bool), axis=1).view(np.int64)


def most_cells(percent: int) -> int:
    """Cells in which two similar large sets differ at most, but for a chance of one in 10^12."""
    # Where least members differ, their bits are still equal in half of the cases.
    differ = (100 - percent) / 200
    most, chance = 512, differ ** 512
    while most and chance < 1e-12:
        most -= 1
        chance += comb(512, most) * differ ** most * (1 - differ) ** (512 - most)
    return most


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Members by which a set of this size and a similar one can differ at most."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def _members_per_part(percent: int) -> float:
    """Largest mean part size that still leaves far more non-empty parts than can differ."""
    differ = (1 + 100 / percent) * (100 - percent) / (100 + percent)
    mean = 4.0
    while (1 - np.exp(-mean)) / mean < 1.4 * differ and mean > 0.1:
        mean -= 0.1
    return mean


def _signatures(codes: np.ndarray, size: np.ndarray, common: np.ndarray, percent: int):
    """(text, signature, differing) for the sets of a chunk.

    ``differing`` is the least share this set has in the members by which two sets differ
    whose first common signature this is: one per signature before it, or half of one where
    both sets may differ in the same part.
    """
    text = (codes >> BITS).astype(np.int64)
    member = codes & MEMBER
    usual = np.zeros(len(codes), bool)
    usual[find(member, common)[0]] = True
    needed = most_different(size, percent) + 1
    needed[size * 100 // percent == size] = 0  # too small to be similar to any other set
    largest = np.where(size * 100 // percent < SMALL, 0, np.log2(np.maximum(size * 100 // percent, 1)).astype(int))
    own = np.where(size < SMALL, 0, np.log2(np.maximum(size, 1)).astype(int))
    per_part = _members_per_part(percent)
    for band in np.unique(np.concatenate((own, largest))):
        inside = (((own == band) | (largest == band)) & (needed > 0))[text]
        if not inside.any():
            continue
        t, m, u = text[inside], member[inside], usual[inside]
        if band:
            # Parts are ranges of the hash, so a text's members of one part are neighbours.
            parts = np.uint64(int(2 ** (band + 1) / per_part))
            part = ((m >> np.uint64(20)) * parts) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (t[1:] != t[:-1]))))
            m, u, t = np.add.reduceat(mix(m), first), np.logical_and.reduceat(u, first), t[first]
        signature = mix(m + np.uint64(int(band) << 56))
        order = np.sort(t.astype(np.uint64) << BITS | u.astype(np.uint64) << np.uint64(51)
                        | signature >> np.uint64(13))
        t = (order >> BITS).astype(np.int64)
        count = np.bincount(t, minlength=len(size))
        rank = np.arange(len(t)) - (np.cumsum(count) - count)[t]
        chosen = rank < needed[t]
        differing = (rank[chosen] // (2 if band else 1)).clip(max=65535).astype(np.uint16)
        yield t[chosen], mix(order[chosen] & np.uint64((1 << 51) - 1)), differing


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros((0, 8), np.int64)]
        for at, to, words in chunks(batch.column("text"), lower=True):
            codes = text_sets(words)
            size, value = _per_text(codes, to - at)
            sizes.append(size)
            hashes.append(value)
            cells.append(_cells(codes, size))
        cells = np.concatenate(cells)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.concatenate(sizes), pa.int64()),
             pa.array(np.concatenate(hashes).view(np.int64)), *[pa.array(cells[:, k]) for k in range(8)]],
            ["id", "n_shingles", "set", *CELLS])


def common_shingles(docs: DataFrame, most: int = COMMON) -> np.ndarray:
    """The 5-grams held by most texts, at most ``most`` of them, as sorted member hashes.

    They only decide which signatures are taken last; any list gives the same links.
    """
    def count(batches):
        for batch in batches:
            found = [text_sets(words) & MEMBER for _, _, words in chunks(batch.column("text"), lower=True)]
            value, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            often = times > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[often].view(np.int64)), pa.array(times[often], pa.int64())], ["member", "n"])

    counted = (docs.select("text").mapInArrow(count, "member long, n long")
               .groupBy("member").agg(F.sum("n").alias("n")).where("n > 3")
               .select("member", F.floor(8 * F.log2("n")).alias("level")).checkpoint())
    # Levels are taken from the top while they fit, so that no task has to sort all 5-grams.
    least, room = None, most
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = level
    if least is None:
        return np.zeros(0, np.uint64)
    return np.sort(counted.where(F.col("level") >= least).select("member").toArrow()["member"].to_numpy().view(np.uint64))


def _groups(signature: np.ndarray, own: np.ndarray, size: np.ndarray, differing: np.ndarray, percent: int):
    """Pairs of sets to compare, and the members (signature, set, differing) of groups too large to pair."""
    # Each signature has an order of its own, so that neighbours differ from group to group.
    order = np.lexsort((mix(own.view(np.uint64) ^ signature), signature))
    new = np.ones(len(order), bool)
    new[1:] = (signature[order[1:]] != signature[order[:-1]]) | (own[order[1:]] != own[order[:-1]])
    chosen = order[new]
    for _ in range(2):
        # Whoever differs too much even from the closest member has no partner here.
        found = signature[chosen]
        start = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        count = np.diff(np.concatenate((start, [len(found)])))
        least = np.repeat(np.minimum.reduceat(differing[chosen], start), count)
        chosen = chosen[(np.repeat(count, count) > 1)
                        & (differing[chosen].astype(np.int64) + least <= most_different(size[chosen], percent))]
        if not len(chosen):
            return np.zeros((2, 0), np.int64), signature[chosen], own[chosen], differing[chosen]
    signature, own, size = signature[chosen], own[chosen], size[chosen].astype(np.int64)
    differing = differing[chosen].astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
    count = np.diff(np.concatenate((start, [len(signature)])))
    # Members of small groups meet all members before them, those of large groups only a few.
    place = np.arange(len(signature)) - np.repeat(start, count)
    crowded = np.repeat(count > CROWD, count)
    left, right = [], []
    for back in range(1, CROWD):
        later = np.flatnonzero((place >= back) & (~crowded | (back <= CROWD_PARTNERS)))
        left.append(later)
        right.append(later - back)
    left, right = np.concatenate(left), np.concatenate(right)
    fits = ((np.minimum(size[left], size[right]) * 100 >= percent * np.maximum(size[left], size[right]))
            & (differing[left] + differing[right] <= (size[left] + size[right]) * (100 - percent) // (100 + percent)))
    left, right = own[left[fits]], own[right[fits]]
    pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)]), axis=1)
    return pairs, signature[crowded], own[crowded], differing[crowded]


def candidates(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(a, b, differing): pairs of sets to compare; with ``differing``, set b is in large group a.

    Sets are named by the lower 40 bits of their hashes.
    """
    owners = block_count(docs, "text")

    def state(batches):
        seen: set[int] = set()
        for batch in batches:
            signature, own, ranks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
            sets, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for at, to, words in chunks(batch.column("text"), lower=True):
                codes = text_sets(words)
                size, value = _per_text(codes, to - at)
                value = value.view(np.int64)
                # One text of each set speaks for its copies in this task.
                new = np.zeros(to - at, bool)
                first = np.unique(value, return_index=True)[1]
                new[[i for i in first.tolist() if value[i] not in seen]] = True
                seen.update(value[new].tolist())
                size = np.where(new, size, 0)
                codes = codes[new[(codes >> BITS).astype(np.int64)]]
                for text, s, differing in _signatures(codes, size, common, percent):
                    signature.append(s)
                    own.append(text + sum(map(len, sets)))
                    ranks.append(differing)
                sets.append(value)
                sizes.append(size.astype(np.int32))
            signature, own, ranks, sets, sizes = map(np.concatenate, (signature, own, ranks, sets, sizes))
            rows: dict[str, list] = {c: [] for c in ("owner", "signatures", "ranks", "sets", "sizes")}
            for owner, part in split_by_owner(signature, owners):
                rows["owner"].append(owner)
                for name, values in (("signatures", signature & np.uint64(SHORT)), ("ranks", ranks),
                                     ("sets", sets[own] & SHORT), ("sizes", sizes[own])):
                    rows[name].append(pack_planes(values[part]))
            yield pa.RecordBatch.from_pydict(rows, pa.schema(
                [("owner", pa.int32()), *[(c, pa.binary()) for c in list(rows)[1:]]]))

    def meet(table: pa.Table) -> pa.Table:
        signature, own, size, ranks = (np.concatenate(unpack_planes(table[c], kind)) for c, kind in (
            ("signatures", np.uint64), ("sets", np.int64), ("sizes", np.int32), ("ranks", np.uint16)))
        owner = np.uint64(table["owner"][0].as_py())
        pairs, group, member, differing = _groups(mix(signature | owner << np.uint64(40)), own, size, ranks, percent)
        return pa.table({
            "a": np.concatenate((pairs[0], group.view(np.int64))), "b": np.concatenate((pairs[1], member)),
            "differing": pa.chunked_array([pa.nulls(pairs.shape[1], pa.int32()), pa.array(differing.astype(np.int32))])})

    return (docs.select("text")
            .mapInArrow(state, "owner int, signatures binary, ranks binary, sets binary, sizes binary")
            .groupBy("owner").applyInArrow(meet, "a long, b long, differing int"))


def similar_pairs(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs``, ids in ``docs``, whose whole texts are similar enough."""
    return compared(docs, pairs, percent).where("linked").select("a", "b")


def compared(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` with ``apart``, the members in only one of the two sets, and whether they link.

    ``pairs`` are read several times, so they should be stored.
    """
    def compare(batches):
        for batch in batches:
            apart, linked = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                sets = []
                for name in ("text_a", "text_b"):
                    codes = [text_sets(words) + (np.uint64(start) << BITS)
                             for start, _, words in chunks(part.column(name), lower=True)]
                    sets.append(np.concatenate(codes))
                both = np.sort(np.concatenate(sets))
                shared = np.bincount((both[1:][both[1:] == both[:-1]] >> BITS).astype(np.int64), minlength=len(part))
                total = np.bincount((both >> BITS).astype(np.int64), minlength=len(part))
                apart.append(total - 2 * shared)
                linked.append(100 * shared >= percent * (total - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(np.concatenate(apart)), pa.array(np.concatenate(linked))],
                ["a", "b", "apart", "linked"])

    few = pairs.count() <= MOST_PAIRS

    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    # The pairs go to the texts, so that a text moves only once to meet a partner.
    first = docs.join(sent(pairs.select(F.col("a").alias("id")).distinct()), "id", "left_semi")
    second = docs.join(sent(pairs), docs["id"] == pairs["b"]).select("a", "b", F.col("text").alias("text_b"))
    return (second.join(first.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, apart long, linked boolean"))


def _differing_cells(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in CELLS), F.lit(0))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and cells leave it open that two sets are similar enough."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    smaller, larger, cells = F.least(size_a, size_b), F.greatest(size_a, size_b), _differing_cells(a, b)
    # Cells of a small and a large set say different things.
    return ((100 * smaller >= percent * larger)
            & F.when(larger < SMALL, (100 + percent) * cells <= (100 - percent) * (size_a + size_b))
            .when(smaller >= SMALL, cells <= most_cells(percent)).otherwise(True))


def _follow_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, component) for the ids of all links in the batches."""
    links = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches]
    if not links:
        return
    ids, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before, least = least, least.copy()
        lower = np.minimum(before[a], before[b])
        np.minimum.at(least, before[a], lower)
        np.minimum.at(least, before[b], lower)
        least = least[least]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[least])], ["id", "component"])


def _components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the stored ``links``, the component named by its least id."""
    if links.count() <= FEW_LINKS:
        return links.select("a", "b").coalesce(1).mapInArrow(_follow_links, "id long, component long").checkpoint()
    hubs = links.select(F.col("a").alias("id"), F.col("a").alias("hub"))
    return bipartite_components(links.select(F.col("b").alias("id"), F.col("a").alias("hub")).union(hubs),
                                "id", "hub")


def _still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose ids are in different components, with these as ``of_a`` and ``of_b``."""
    for side in ("a", "b"):
        of = labels.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}"))
        pairs = pairs.join(of, side, "left").withColumn(f"of_{side}", F.coalesce(f"of_{side}", side))
    return pairs.where("of_a != of_b").select("a", "b", "of_a", "of_b")


def _with_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after further links: only the components that these connect are joined anew."""
    joined = _components(_still_apart(links, labels).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).checkpoint())
    further = joined.select(F.col("id").alias("component"), F.col("component").alias("further"))
    return (labels.join(further, "component", "left").select("id", F.coalesce("further", "component").alias("component"))
            .union(joined.join(labels, "id", "left_anti").select("id", "component")).checkpoint())


def _in_parts(crowds: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the crowds that are not one component yet, with the component most members are in."""
    placed = (crowds.join(labels.select(F.col("id").alias("first"), "component"), "first", "left")
              .withColumn("component", F.coalesce("component", "first")))
    parts = (placed.groupBy("signature", "component").agg(F.count("*").alias("n"))
             .groupBy("signature").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
             .where("parts > 1").drop("parts"))
    return placed.join(parts, "signature")


def _join_crowds(docs: DataFrame, crowds: DataFrame, links: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Labels after linking the members of large groups, without comparing everybody with everybody.

    Each main component has a centre, the set with most links. All members are compared with it,
    one comparison each, which links most of them. Two sets differ at least by the difference of
    their distances from the centre, so the rest can link only where these are close, and where
    cells and ranks allow it too.
    """
    ends = links.select(F.col("a").alias("id")).union(links.select(F.col("b").alias("id")))
    centres = (ends.groupBy("id").agg(F.count("*").alias("n")).join(labels, "id")
               .groupBy("component").agg(F.max_by("id", F.struct("n", "id")).alias("centre")))
    centred = (_in_parts(crowds, labels).join(centres.withColumnRenamed("component", "main"), "main", "left")
               .withColumn("centre", F.coalesce("centre", "main")).drop("main", "component").checkpoint())
    spokes = compared(docs, centred.where("first != centre").select(F.col("centre").alias("a"), F.col("first").alias("b"))
                      .distinct().checkpoint(), percent).checkpoint()
    labels = _with_links(labels, spokes.where("linked").select("a", "b"))
    distance = spokes.select(F.col("a").alias("centre"), F.col("b").alias("first"), "apart")
    members = (_in_parts(centred.join(distance, ["centre", "first"], "left").withColumn("apart", F.coalesce("apart", F.lit(0))), labels)
               .checkpoint())
    total = F.col("x.size") + F.col("y.size")
    more = (members.where("component != main").alias("x").join(members.alias("y"), "signature")
            .where((F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent)
                   & ((100 + percent) * F.abs(F.col("x.apart") - F.col("y.apart")) <= (100 - percent) * total)
                   & ((100 + percent) * (F.col("x.differing") + F.col("y.differing")) <= (100 - percent) * total))
            .select(F.least("x.first", "y.first").alias("a"), F.greatest("x.first", "y.first").alias("b"))
            .distinct().checkpoint())
    return labels if more.isEmpty() else _with_links(labels, similar_pairs(docs, more, percent))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Words are compared without the case of A-Z. ``n_shingles`` is the size of the row's
    set and ``component_id`` the least key that links lead to. A null or blank text has an
    empty set and stays alone. Keys are integers; rows with equal keys should have been
    merged before, and rows with a null key are left out. Other columns are ignored.

    No link is lost, apart from chances below one in 10^12: two different sets with one
    64-bit hash, a set with most of its members in very few parts, or two large similar
    sets whose least members differ far more often than the others.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text")).where("id is not null")
    members = docs.mapInArrow(_set_rows, "id long, n_shingles long, set long, "
                              + ", ".join(f"{c} long" for c in CELLS)).checkpoint()
    sets = members.where("n_shingles > 0").groupBy("set").agg(
        F.min("id").alias("first"), F.max("n_shingles").alias("size"), F.count("*").alias("copies"),
        *[F.max(c).alias(c) for c in CELLS]).withColumn("short", F.col("set").bitwiseAND(F.lit(SHORT))).checkpoint()
    found = candidates(docs, common_shingles(docs), percent).checkpoint()

    def named(pairs: DataFrame) -> DataFrame:
        """Sets by the first id that has them, the lesser one as a, with the share of cells in which they differ."""
        return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.short"))
                .join(sets.alias("y"), F.col("b") == F.col("y.short"))
                .where(_may_link("x", "y", percent) & (F.col("x.first") != F.col("y.first")))
                .select(F.least("x.first", "y.first").alias("a"), F.greatest("x.first", "y.first").alias("b"),
                        (_differing_cells("x", "y") / (F.col("x.size") + F.col("y.size"))).alias("differ")).distinct())

    pairs = named(found.where("differing is null").select("a", "b").distinct()).checkpoint()
    # One partner each, the one that seems closest; ties by hash, so that no set is everyone's partner.
    tried = (pairs.groupBy("b").agg(F.min_by("a", F.struct("differ", F.xxhash64("a", "b"))).alias("a"))
             .select("a", "b").checkpoint())
    links = similar_pairs(docs, tried, percent).checkpoint()
    labels = _components(links)
    untried = _still_apart(pairs.join(tried, ["a", "b"], "left_anti"), labels).select("a", "b").checkpoint()
    if not untried.isEmpty():
        found_later = similar_pairs(docs, untried, percent).checkpoint()
        links = links.union(found_later)
        labels = _with_links(labels, found_later)
    crowds = found.where("differing is not null").select(
        F.col("a").alias("signature"), F.col("b").alias("short"), "differing")
    if not crowds.isEmpty():
        labels = _join_crowds(docs, crowds.join(sets.drop("copies", "set"), "short").drop("short"), links, labels, percent)
    # Only sets with copies or links need a name; all other rows stand for themselves.
    names = (sets.join(labels.select(F.col("id").alias("first"), "component"), "first", "left")
             .where("copies > 1 or component is not null")
             .select("set", F.coalesce("component", "first").alias("component")))
    return (members.join(names, (members["set"] == names["set"]) & (members["n_shingles"] > 0), "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the least doc_id among its near copies."""
    return near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
