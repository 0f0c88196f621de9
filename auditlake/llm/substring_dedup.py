"""Remove passages that an earlier document already holds, wherever they start.

Seed and extend. Each window of 13 words has an anchor, the least hash among its runs
of 5 words (winnowing): equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share one. Documents meet on anchors first. Only around
anchors that several documents hold are matches extended word by word to whole
windows, and each window finds the least key of a document that has it. Overlapping
repeated windows join into maximal repeats, which later documents lose.

Documents are joined through ``packed`` blocks: no pairs of documents are formed, so a
passage that a third of all documents share costs one entry per block of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.packed import block_count, pack, split_by_owner, unpack
from auditlake.llm.words import chunks, find, run_hashes, run_starts, sliding_min
from auditlake.sources.tables import read_table

LENGTH = 13
SEED = 5
LAST = np.iinfo(np.int64).max  # a null key comes after all others


def _anchored(texts: pa.ChunkedArray, length: int, seed: int):
    """Per chunk of texts: (first row, words, first word of each window, anchor of each window)."""
    for at, _, words in chunks(texts):
        start = run_starts(words.text, length)
        # The seeds of one window begin at length - seed + 1 consecutive words of its text.
        anchor = (sliding_min(run_hashes(words.hash, seed), length - seed + 1)[start]
                  if len(start) else np.zeros(0, np.uint64))
        yield at, words, start, anchor


def _keys(table: pa.Table) -> np.ndarray:
    return table["key"].fill_null(LAST).to_numpy()


def _anchors(block: list) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct anchors, and those that occur in separate places."""
    found = [np.zeros(0, np.uint64)]
    for _, words, start, anchor in block:
        if len(anchor):
            text = words.text[start]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            found.append(anchor[new])
    value, times = np.unique(np.concatenate(found), return_counts=True)
    return value, value[times > 1]


def _least_keys(value: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct value, its least key, and whether it has several keys."""
    order = np.lexsort((key, value))
    value, key = value[order], key[order]
    first = np.ones(len(value), bool)
    first[1:] = value[1:] != value[:-1]
    start = np.flatnonzero(first)
    end = np.concatenate((start[1:], [len(value)]))[:len(start)] - 1
    return value[start], key[start], key[end] != key[start]


def _marked(words, covered_from: np.ndarray, length: int) -> np.ndarray:
    """Words inside any window that starts at ``covered_from``."""
    change = np.zeros(len(words.start) + 1, np.int32)
    change[covered_from] += 1
    np.subtract.at(change, covered_from + length, 1)
    return np.cumsum(change[:-1]) > 0


def _join_kept(words, kept: np.ndarray) -> pa.Array:
    """Per text, the kept words joined by single spaces, built on the bytes."""
    size = len(words.data)
    chosen = np.flatnonzero(kept)
    text = words.text[chosen]
    last = np.ones(len(chosen), bool)
    last[:-1] = text[1:] != text[:-1]
    # A word takes the white space after it along, except for the last one kept.
    change = np.zeros(size + 2, np.int8)
    change[words.start[chosen]] += 1
    change[words.end[chosen] + ~last] -= 1
    take = np.cumsum(change[:size], dtype=np.int8) > 0
    data = words.data.copy()
    data[(data >= 9) & (data <= 13)] = 32
    offsets = np.concatenate(([0], np.cumsum(take, dtype=np.int64)))[words.bounds]
    return pa.LargeStringArray.from_buffers(
        len(words.bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[take]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(key, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes if it lies in a run of ``length`` words that also occurs in a row with a
    smaller key; repeats within one row stay. ``kept_text`` joins what is left by single
    spaces. Runs are compared as given, before anything is removed. Null texts count as
    empty; null keys come after all others; rows with equal keys do not affect each other.
    Other columns are ignored. Equality is that of 64-bit hashes.
    """
    # One shuffle of the texts serves all three steps that read them.
    n_blocks = block_count(docs, text)
    blocks = docs.select(
        F.pmod(F.xxhash64(docs[key]), F.lit(n_blocks)).cast("int").alias("block"),
        docs[key].cast("long").alias("key"), docs[text].alias("text"))

    def state_anchors(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        anchors, _ = _anchors(_anchored(table["text"], length, seed))
        parts = list(split_by_owner(anchors, n_blocks))
        return pa.table({"owner": pa.array([o for o, _ in parts], pa.int32()),
                         "block": pa.array([block] * len(parts), pa.int32()),
                         "anchors": pa.array([pack(anchors[p]) for _, p in parts], pa.binary())})

    def shared_anchors(table: pa.Table) -> pa.Table:
        """Tell each block which of its anchors another block holds too."""
        stated = unpack(table["anchors"], np.uint64)
        value, times = np.unique(np.concatenate(stated), return_counts=True)
        found = [x[find(x, value[times > 1])[0]] for x in stated]
        return pa.table({"block": table["block"], "anchors": pa.array([pack(x) for x in found], pa.binary())}
                        ).filter(pa.array([len(x) > 0 for x in found], pa.bool_()))

    def state_windows(block_key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        rows: dict[str, list] = {c: [] for c in ("owner", "block", "windows", "least", "several")}
        if len(texts):
            block = list(_anchored(texts["text"], length, seed))
            seeds = np.unique(np.concatenate([*unpack(shared["anchors"], np.uint64), _anchors(block)[1]]))
            keys, values, owners = _keys(texts), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for at, words, start, anchor in block:
                extend = start[find(anchor, seeds)[0]]
                if len(extend):
                    values.append(run_hashes(words.hash, length)[extend])
                    owners.append(keys[words.text[extend] + at])
            value, least, several = _least_keys(np.concatenate(values), np.concatenate(owners))
            for owner, part in split_by_owner(value, n_blocks):
                rows["owner"].append(owner)
                rows["block"].append(block_key[0].as_py())
                rows["windows"].append(pack(value[part]))
                rows["least"].append(pack(least[part]))
                rows["several"].append(pack(np.packbits(several[part])))
        return pa.table(rows, schema=pa.schema([
            ("owner", pa.int32()), ("block", pa.int32()), ("windows", pa.binary()),
            ("least", pa.binary()), ("several", pa.binary())]))

    def earlier_windows(table: pa.Table) -> pa.Table:
        """Tell each block the least key of its windows that some of its documents hold later."""
        stated, keys = unpack(table["windows"], np.uint64), unpack(table["least"], np.int64)
        value, least, _ = _least_keys(np.concatenate(stated), np.concatenate(keys))
        found, firsts = [], []
        for x, own, several in zip(stated, keys, unpack(table["several"], np.uint8)):
            first = least[np.searchsorted(value, x)]
            later = (first < own) | np.unpackbits(several, count=len(x)).astype(bool)
            found.append(pack(x[later]))
            firsts.append(pack(first[later]))
        return pa.table({"block": table["block"], "windows": pa.array(found, pa.binary()),
                         "least": pa.array(firsts, pa.binary())}
                        ).filter(pa.array([len(x) > 0 for x in found], pa.bool_()))

    def remove(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        keys = _keys(texts)
        value = np.concatenate([np.zeros(0, np.uint64), *unpack(earlier["windows"], np.uint64)])
        least = np.concatenate([np.zeros(0, np.int64), *unpack(earlier["least"], np.int64)])
        order = np.argsort(value)
        value, least = value[order], least[order]
        none = np.zeros(0, np.int64)
        n_words, n_removed, kept_texts = [none], [none], []
        for at, _, words in chunks(texts["text"]):
            start = run_starts(words.text, length)
            if len(start) and len(value):
                held, place = find(run_hashes(words.hash, length)[start], value)
                start = start[held][least[place] < keys[words.text[start[held]] + at]]
            else:
                start = none
            removed = _marked(words, start, length)
            n_words.append(words.count)
            n_removed.append(np.diff(np.concatenate(([0], np.cumsum(removed)))[words.first]))
            kept_texts.append(_join_kept(words, ~removed).cast(pa.string()))
        return pa.table({"key": texts["key"], "n_words": np.concatenate(n_words).astype(np.int64),
                         "n_removed": np.concatenate(n_removed).astype(np.int64),
                         "kept_text": pa.chunked_array(kept_texts, pa.string())})

    texts = blocks.groupBy("block")
    shared = (texts.applyInArrow(state_anchors, "owner int, block int, anchors binary")
              .groupBy("owner").applyInArrow(shared_anchors, "block int, anchors binary"))
    earlier = (texts.cogroup(shared.groupBy("block"))
               .applyInArrow(state_windows, "owner int, block int, windows binary, least binary, several binary")
               .groupBy("owner").applyInArrow(earlier_windows, "block int, windows binary, least binary"))
    return (texts.cogroup(earlier.groupBy("block"))
            .applyInArrow(remove, "key long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("key", key))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the rest."""
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
