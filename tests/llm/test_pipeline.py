"""All stages of the corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_keep_their_values_and_copies_merge(spark, tmp_path):
    rng = random.Random(12)

    def prose():
        return " ".join(f"word{rng.randrange(3000)}" for _ in range(80))

    texts = [prose() for _ in range(60)]
    rows = [(i, t, "en", "a", 7 * i, f"own{i}", True) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3]]  # delivered again
    rows += [(100, texts[5] + " more", "en", "a", 1, "copy", False), (None, prose(), "en", "a", 2, "unnamed", None),
             (None, texts[6], "en", "a", 3, "unnamed copy", None), (101, None, None, None, None, None, None)]
    item = prose()
    rows.append((102, f"{texts[8][:80]} {item} {texts[9][:80]}", "en", "a", 4, "leak", None))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars int, size string, kept boolean")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id int, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
    found = kept.collect()
    given = {tuple(r) for r in rows}
    assert all(tuple(r) in given for r in found)
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(60))
    assert [r.size for r in found if r.doc_id is None] == ["unnamed"]
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.count() == len(found)
