"""Remove every passage of 400 bytes or more that stands in more than one place.

Repeats are found in Burrows-Wheeler transforms. A block of texts sorts the suffixes of the
passages it has to compare and states them as a transform; a merging task gets the
transforms of many blocks and interleaves them without sorting the suffixes again. The
interleave is refined round by round: suffixes that agree on their first h bytes are told apart
by the places of the suffixes h bytes further on, which the transforms themselves give, so the
known common prefix doubles each time. Suffixes still together after 400 bytes begin the same
400 bytes: those are the repeats.

Only passages that can repeat are compared. Every window of 400 bytes has an anchor, the least
hash among its runs of 32 bytes, so equal windows have equal anchors. Neighbouring windows with
one anchor form a piece. Blocks state the hashes of their pieces first. A piece that occurs
twice is a repeat from end to end, so one copy of each different piece of a shared anchor is
merged. An anchor with a single piece has repeats only if the piece overlaps itself; then its
anchor stands in it twice, and it is merged as well. Where an anchor has too many different
pieces for one task, their windows are compared one by one through their hashes, spread over
all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.packed import block_count, pack, split_by_owner, unpack
from auditlake.llm.words import find, mix, sliding_min, texts_of
from auditlake.sources.tables import read_table

LENGTH = 400
SEED = 32
# Windows whose hashes are computed at a time.
SEGMENT = 1 << 20
# Different pieces of one anchor that one task merges.
MOST_PIECES = 1000
# Ends each piece in a transform; no byte of a UTF-8 text.
STOP = 0xFF
# What a block is told about a piece: it occurs elsewhere, state its text, state its windows' hashes.
REPEATED, MERGE, HASH = 1, 2, 4

_BASE = 0x9E3779B97F4A7C17
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base & (1 << 64) - 1, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


class Hashes:
    """64-bit hashes of any stretches of some bytes, from prefix sums of a polynomial."""

    _up = _powers(_BASE, SEGMENT + LENGTH)
    _down = _powers(pow(_BASE, -1, 1 << 64), SEGMENT + LENGTH)

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * self._up[:len(data)], out=self.sums[1:])

    def at(self, start: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self._down[start])

    def everywhere(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self._down[:n])


class Pieces:
    """Runs of windows with one anchor: first and last window, anchor and a hash of the whole."""

    def __init__(self, at: int, hashes: Hashes, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int):
        self.hashes, self.offset, self.length = hashes, at, length
        self.first, self.last, self.anchor = first + at, last + at, anchor
        # A piece is no longer than two windows, so its first and last one cover it.
        self.key = mix(hashes.at(first, length) + mix(hashes.at(last, length) + (last - first).astype(np.uint64)))

    def looped(self, seed: int) -> np.ndarray:
        """Which pieces hold their anchor more than once, as all do that hold a window twice."""
        anchors, own = np.unique(self.anchor, return_inverse=True)
        place, which = find(mix(self.hashes.everywhere(seed)), anchors)
        spots = np.sort(which << 32 | place)
        first, last = self.first - self.offset, self.last - self.offset + self.length - seed
        return np.searchsorted(spots, own << 32 | last, "right") - np.searchsorted(spots, own << 32 | first) > 1

    def windows(self, piece: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of a piece's windows and their hashes."""
        place = np.arange(self.first[piece], self.last[piece] + 1)
        return place, self.hashes.at(place - self.offset, self.length)


def pieces(data: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> Iterator[Pieces]:
    """The pieces of texts that follow each other in ``data``, about a megabyte at a time."""
    for at in range(0, max(len(data) - length + 1, 0), SEGMENT):
        part = data[at:at + SEGMENT + length - 1]
        hashes = Hashes(part)
        n = len(part) - length + 1
        anchor = sliding_min(hashes.everywhere(seed), length - seed + 1)[:n]
        # No window starts in the last bytes of a text.
        ends = bounds[1:][(bounds[1:] > at) & (bounds[:-1] < at + n + length)]
        change = np.zeros(n + 1, np.int32)
        np.add.at(change, np.clip(ends - at - length + 1, 0, n), 1)
        np.subtract.at(change, np.clip(ends - at, 0, n), 1)
        inside = np.cumsum(change[:n]) == 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        first = np.flatnonzero(new)
        old = inside.copy()
        old[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
        last = np.flatnonzero(old)
        # Texts that repeat themselves have long runs; they are cut.
        cuts = (last - first) // length + 1
        step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        first = np.repeat(first, cuts) + step * length
        last = np.minimum(np.repeat(last, cuts), first + length - 1)
        if len(first):
            # Least hashes are small numbers; mixed again, they spread over all tasks.
            yield Pieces(at, hashes, first, last, mix(anchor[first]), length)


def refine(order: np.ndarray, rank: np.ndarray, places: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Split groups of equally ranked suffixes by the ranks of the suffixes ``then``.

    ``order`` lists suffixes, ``rank`` gives for each the place where its group begins, and
    ``places`` are those of groups with several members. Returns the places still shared.
    """
    rows = order[places]
    key = rank[rows].astype(np.int64) << 32 | rank[then[rows]]
    # Suffixes come nearly in order already; a stable sort merges what is sorted.
    by = np.argsort(key, kind="stable")
    rows, key = rows[by], key[by]
    order[places] = rows
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    count = np.diff(np.concatenate((start, [len(key)])))
    rank[rows] = np.repeat(places[start], count)
    return places[np.repeat(count > 1, count)]


def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, ranks and shared places of suffixes by a first key."""
    order, rank = np.arange(len(key), dtype=np.int32), np.zeros(len(key), np.int32)
    by = np.argsort(key, kind="stable").astype(np.int32)
    start = np.flatnonzero(np.concatenate(([True], key[by[1:]] != key[by[:-1]])))
    count = np.diff(np.concatenate((start, [len(key)])))
    rank[by] = np.repeat(start, count)
    return by, rank, order[np.repeat(count > 1, count)]


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a text that is no repetition, and the row of each position."""
    key, here = text.astype(np.uint64), np.arange(len(text))
    for width in (1, 2, 4):
        key = key << np.uint64(8 * width) | np.roll(key, -width)
    order, rank, places = _ranked(key)
    width = 8
    while len(places):
        places = refine(order, rank, places, (here + width) % len(text))
        width *= 2
    return text[order - 1], rank


def merge(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of several transforms begin the same ``length`` bytes as another one, and the row
    of the next suffix for each. Rows are numbered through all transforms."""
    offset = np.cumsum([0, *map(len, transforms)])
    follow = np.concatenate([np.argsort(t, kind="stable").astype(np.int32) + np.int32(o)
                             for t, o in zip(transforms, offset)])
    key, width, step = np.concatenate(transforms)[follow].astype(np.uint64), 1, follow
    rest, further = length - (1 << length.bit_length() - 1), None
    while width < 8:
        key = key << np.uint64(8 * width) | key[step]
        if rest & width:
            further = step if further is None else step[further]
        step, width = step[step], width * 2
    order, rank, places = _ranked(key)
    while width * 2 <= length and len(places):
        places = refine(order, rank, places, step)
        if rest & width:
            further = step if further is None else step[further]
        step, width = step[step], width * 2
    if further is not None and len(places):
        # The suffixes agree on a power of two; the same many bytes further on reach the full length.
        places = refine(order, rank, places, further)
    repeated = np.zeros(len(follow), bool)
    repeated[order[places]] = True
    return repeated, follow


def repeated_runs(transforms: list[np.ndarray], starts: list[np.ndarray], windows: np.ndarray, length: int):
    """(piece, first, last) for the runs of repeated windows in the merged pieces.

    ``starts`` has the row of each piece's first suffix, ``windows`` how many windows it has.
    """
    repeated, follow = merge(transforms, length)
    row = np.concatenate([s + o for s, o in zip(starts, np.cumsum([0, *map(len, transforms)]))])
    found = np.zeros((len(row), int(windows.max()) + 2), np.int8)
    for k in range(1, found.shape[1] - 1):
        found[:, k] = repeated[row] & (k <= windows)
        row = follow[row]
    change = np.diff(found, axis=1)
    piece, first = np.nonzero(change == 1)
    return piece, first, np.nonzero(change == -1)[1] - 1


def _several(key: np.ndarray, *others: np.ndarray):
    """Distinct keys with their first others, and whether a key occurs more than once."""
    value, first, count = np.unique(key, return_index=True, return_counts=True)
    return value, *[o[first] for o in others], count > 1


def _covered(first: np.ndarray, last: np.ndarray, bounds: np.ndarray, length: int):
    """Maximal removed stretches (text, from, to) for runs of repeated windows."""
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate(last[order] + length)
    text = np.searchsorted(bounds, start, "right") - 1
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] > end[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    return text[begin], start[begin], end[np.concatenate((begin[1:], [len(end)]))[:len(begin)] - 1]


def _table(rows: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({c: pa.array(rows[c], kind) for c, kind in kinds.items()})


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Texts are taken as UTF-8 bytes. A byte goes if it lies in a run of ``length`` bytes that
    also starts anywhere else, in the same row or another, overlapping or not; all copies go,
    the first one too. Runs are compared as given, before anything is removed, and never cross
    rows. ``kept`` joins the bytes that are left, which may cut a character; ``n_spans`` counts
    the stretches taken out. Null texts are empty. Keys are only carried along, so null and
    repeated keys are rows like any other, and equal rows remove each other's texts. Other
    columns are ignored. Pieces are told apart by two 64-bit hashes.
    """
    n_blocks = block_count(docs, text)
    blocks = docs.select(
        F.pmod(F.xxhash64(docs[key], docs[text]), F.lit(n_blocks)).cast("int").alias("block"),
        docs[key].alias("key"), docs[text].alias("text"))
    texts = blocks.groupBy("block")
    told = {"block": pa.int32(), "pieces": pa.binary(), "actions": pa.binary()}
    stated = {"owner": pa.int32(), "block": pa.int32(), "transform": pa.binary(), "starts": pa.binary(),
              "windows": pa.binary(), "pieces": pa.binary(), "hashes": pa.binary(), "several": pa.binary()}
    repeats = {"block": pa.int32(), "pieces": pa.binary(), "first": pa.binary(), "last": pa.binary(), "hashes": pa.binary()}

    def state_pieces(table: pa.Table) -> pa.Table:
        found = [(p.key, p.anchor, p.looped(seed)) for p in pieces(*texts_of(table["text"]), length, seed)]
        none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
        piece, anchor, looped, several = _several(*map(np.concatenate, zip(none, *found)))
        rows: dict[str, list] = {c: [] for c in ("owner", "block", "anchors", "pieces", "several", "looped")}
        for owner, part in split_by_owner(anchor, n_blocks):
            for name, value in zip(rows, (owner, table["block"][0].as_py(), pack(anchor[part]), pack(piece[part]),
                                          pack(several[part]), pack(looped[part]))):
                rows[name].append(value)
        return _table(rows, {"owner": pa.int32(), "block": pa.int32(), **dict.fromkeys(list(rows)[2:], pa.binary())})

    def judge_pieces(table: pa.Table) -> pa.Table:
        """Tell each block which pieces repeat as a whole and which it has to state for merging."""
        parts = unpack(table["pieces"], np.uint64)
        piece, anchor = np.concatenate(parts), np.concatenate(unpack(table["anchors"], np.uint64))
        several, looped = (np.concatenate(unpack(table[c], np.bool_)) for c in ("several", "looped"))
        order = np.lexsort((piece, anchor))
        anchor, piece = anchor[order], piece[order]
        new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        new = new_anchor | np.concatenate(([True], piece[1:] != piece[:-1]))
        group = np.cumsum(new) - 1
        repeated = (np.bincount(group) + np.bincount(group, several[order]) > 1)[group]
        different = np.bincount(np.cumsum(new_anchor) - 1, new)[np.cumsum(new_anchor) - 1]
        action = np.zeros(len(order), np.uint8)
        compared = new & ((different > 1) | looped[order] & ~repeated)
        action[order] = repeated * REPEATED + compared * np.where(different > MOST_PIECES, HASH, MERGE)
        actions = np.split(action, np.cumsum([len(p) for p in parts])[:-1])
        return _table({"block": table["block"].to_pylist(), "pieces": [pack(p[a > 0]) for p, a in zip(parts, actions)],
                       "actions": [pack(a[a > 0]) for a in actions]}, told)

    def wanted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        piece = np.concatenate([np.zeros(0, np.uint64), *unpack(table["pieces"], np.uint64)])
        action = np.concatenate([np.zeros(0, np.uint8), *unpack(table["actions"], np.uint8)])
        order = np.argsort(piece)
        return piece[order], action[order]

    def state_transforms(block: tuple, table: pa.Table, judged: pa.Table) -> pa.Table:
        known, action = wanted(judged)
        rows: dict[str, list] = {c: [] for c in stated}
        data, bounds = texts_of(table["text"])
        single = [np.zeros(0, np.uint64)]
        merged: list[tuple] = []
        seen = np.zeros(len(known), bool)
        for part in pieces(data, bounds, length, seed) if len(known) else ():
            piece, place = find(part.key, known)
            place, first = np.unique(place, return_index=True)
            piece, place = piece[first][~seen[place]], place[~seen[place]]
            seen[place] = True
            for p in piece[action[place] & HASH > 0]:
                single.append(part.windows(p)[1])
            send = action[place] & MERGE > 0
            merged.append((part.anchor[piece[send]], known[place[send]], part.first[piece[send]], part.last[piece[send]]))

        def add(**values) -> None:
            for c in rows:
                rows[c].append(block[0].as_py() if c == "block" else values.get(c))

        if merged:
            anchor, name, first, last = map(np.concatenate, zip(*merged))
            for owner, part in split_by_owner(anchor, n_blocks):
                texts = [x for p in part for x in (data[first[p]:last[p] + length], [STOP])]
                whole = np.concatenate(texts).astype(np.uint8)
                column, rank = transform(whole)
                start = np.concatenate(([0], np.cumsum([len(t) for t in texts])))[:-1:2]
                add(owner=owner, transform=pack(column), starts=pack(rank[start]), pieces=pack(name[part]),
                    windows=pack((last - first + 1)[part].astype(np.int32)))
        value, several = _several(np.concatenate(single))
        for owner, part in split_by_owner(value, n_blocks):
            add(owner=owner, hashes=pack(value[part]), several=pack(several[part]))
        return _table(rows, stated)

    def find_repeats(table: pa.Table) -> pa.Table:
        """Merge the transforms of all blocks; tell each block where its pieces repeat."""
        rows: dict[str, list] = {c: [] for c in repeats}

        def add(**values) -> None:
            for c in rows:
                rows[c].append(values.get(c))

        part = table.filter(table["transform"].is_valid())
        if len(part):
            name = unpack(part["pieces"], np.uint64)
            piece, first, last = repeated_runs(
                unpack(part["transform"], np.uint8), unpack(part["starts"], np.int32),
                np.concatenate(unpack(part["windows"], np.int32)), length)
            cut = np.searchsorted(piece, np.cumsum([0, *map(len, name)]))
            name = np.concatenate(name)
            for block, low, high in zip(part["block"].to_pylist(), cut, cut[1:]):
                if high > low:
                    add(block=block, pieces=pack(name[piece[low:high]]), first=pack(first[low:high].astype(np.int32)),
                        last=pack(last[low:high].astype(np.int32)))
        part = table.filter(table["hashes"].is_valid())
        if len(part):
            values, several = unpack(part["hashes"], np.uint64), np.concatenate(unpack(part["several"], np.bool_))
            whole = np.concatenate(values)
            value, _, twice = _several(whole, whole)
            repeated = np.union1d(value[twice], whole[several])
            for block, own in zip(part["block"].to_pylist(), values):
                add(block=block, hashes=pack(own[find(own, repeated)[0]]))
        return _table(rows, repeats)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        data, bounds = texts_of(table["text"])
        judged = found.filter(found["actions"].is_valid())
        known, action = wanted(judged)
        whole, hashed = known[action & REPEATED > 0], known[action & HASH > 0]
        runs = found.filter(found["first"].is_valid())
        name, first, last = (np.concatenate([np.zeros(0, kind), *unpack(runs[c], kind)])
                             for c, kind in (("pieces", np.uint64), ("first", np.int32), ("last", np.int32)))
        order = np.argsort(name, kind="stable")
        name, first, last = name[order], first[order], last[order]
        single = np.unique(np.concatenate([np.zeros(0, np.uint64), *unpack(
            found.filter(found["hashes"].is_valid())["hashes"], np.uint64)]))
        starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in pieces(data, bounds, length, seed) if len(found) else ():
            at, _ = find(part.key, whole)
            starts.append(part.first[at])
            ends.append(part.last[at])
            low, high = np.searchsorted(name, part.key), np.searchsorted(name, part.key, "right")
            piece = np.repeat(np.arange(len(low)), high - low)
            run = np.arange(len(piece)) - np.repeat(np.cumsum(high - low) - high, high - low)
            starts.append(part.first[piece] + first[run])
            ends.append(part.first[piece] + last[run])
            for p in find(part.key, hashed)[0]:
                place, value = part.windows(p)
                place = place[find(value, single)[0]]
                starts.append(place)
                ends.append(place)
        text, start, end = _covered(np.concatenate(starts), np.concatenate(ends), bounds, length)
        change = np.zeros(len(data) + 1, np.int8)
        np.add.at(change, start, 1)
        np.subtract.at(change, end, 1)
        keep = np.cumsum(change[:-1], dtype=np.int8) == 0
        size, n = np.diff(bounds), len(bounds) - 1
        removed = np.bincount(text, end - start, n).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(size - removed)))
        return pa.table({"key": table["key"], "n_bytes": size, "n_removed": removed,
                         "n_spans": np.bincount(text, minlength=n).astype(np.int64),
                         "kept": pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(
                             data[keep])]).cast(pa.binary())})

    def names(kinds: dict[str, pa.DataType]) -> str:
        return ", ".join(f"{c} {'int' if kind == pa.int32() else 'binary'}" for c, kind in kinds.items())

    judged = (texts.applyInArrow(state_pieces, "owner int, block int, anchors binary, pieces binary, several binary, looped binary")
              .groupBy("owner").applyInArrow(judge_pieces, names(told)))
    found = (texts.cogroup(judged.groupBy("block")).applyInArrow(state_transforms, names(stated))
             .groupBy("owner").applyInArrow(find_repeats, names(repeats)))
    answers = found.unionByName(judged, allowMissingColumns=True)
    kind = docs.schema[key].dataType.simpleString()
    return (texts.cogroup(answers.groupBy("block"))
            .applyInArrow(remove, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))


def repeated_bytes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many bytes stand elsewhere too, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
