"""Quality rules learned as decision lists: ordered threshold tests that reject documents.

Every document is described by a few text statistics. From labelled documents,
sequential covering finds rules: a rule grows by adding the threshold test that
gains most on two thirds of the labelled rows, is pruned back on the other third,
and the rows it covers are set aside before the next rule is learned. The list
becomes one conditional Spark expression, applied to any number of documents.

Insults leave no trace in a text's form. The words that are typical of documents
labelled toxic are learned first, and their share is one more statistic.

Text statistics, learning and application are DataFrame expressions throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Labelled rows that rules are learned from; more add nothing to a handful of thresholds.
LABELLED_ROWS = 20_000
# Of the documents with a toxic word, so many are toxic at least; and by chance alone, a
# whole vocabulary would have one such word in a hundred trials.
TOXIC_SHARE, TOXIC_CHANCE = 0.9, 0.01
# Cut points tried per statistic.
CUTS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of 8 words that occur at least twice in the text."""
    n = F.size(hashes)

    def of_windows(windows: Column) -> Column:
        # Sorted by hash, then by place, equal windows are neighbours.
        def of_sorted(rows: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(rows, i)["h"] == F.get(rows, j)["h"], F.lit(False))

            found = F.filter(rows, lambda row, i: same(i, i - 1) | same(i, i + 1))
            starts = F.array_sort(F.transform(found, lambda row: row["i"]))
            # Each window adds the words that the one before it has not covered.
            return _let(starts, lambda s: F.aggregate(
                s, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"),
                                         at.alias("last")),
                lambda acc: acc["n"]))

        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        keyed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(repeated, _let(F.array_sort(keyed), of_sorted)).otherwise(0)

    def joined(parts: Column, step: int) -> Column:
        return F.transform(parts, lambda h, i: F.xxhash64(h, F.get(parts, i + step)))

    # Hashes of 2, 4 and then 8 words; the last 7 would reach beyond the text.
    windows = _let(joined(hashes, 1), lambda two: _let(joined(two, 2), lambda four: joined(four, 4)))
    return F.when(n > WINDOW, _let(F.slice(windows, F.lit(1), n - WINDOW + 1), of_windows)).otherwise(0)


def _of_hashes(hashes: Column) -> Column:
    stutters = F.filter(hashes, lambda h, i: F.coalesce(h == F.get(hashes, i - 1), F.lit(False)))
    return F.struct(_repeated_words(hashes).cast("long").alias("n_repeat_words"),
                    F.size(stutters).cast("long").alias("n_stutters"))


def _plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _statistics(text: Column, toxic_words: Sequence[str]) -> Column:
    def of_words(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _let(hashes, _of_hashes).alias("h"))

    def of_lines(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    def of_marks(marks: Column) -> Column:
        return F.struct(
            F.length(F.regexp_replace(marks, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(marks, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"))

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _let(words, of_words).alias("w"),
        _let(lines, of_lines).alias("n_dup_lines"),
        (F.size(F.filter(_plain_words(text), lambda word: word.isin(*toxic_words))) if toxic_words else F.lit(0))
        .cast("long").alias("n_toxic_words"),
        _let(F.regexp_replace(text, rf"[^{SYMBOLS}\p{{Lu}}]+", ""), of_marks).alias("m"))


# Each count and where _statistics puts it.
COUNTS = {"n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "m.n_symbols",
          "n_dup_lines": "n_dup_lines", "n_repeat_words": "w.h.n_repeat_words",
          "n_stutters": "w.h.n_stutters", "n_capitals": "m.n_capitals",
          "n_toxic_words": "n_toxic_words"}


def with_statistics(docs: DataFrame, text: str = "text", toxic_words: Sequence[str] = ()) -> DataFrame:
    """Add the text statistics ``COUNTS`` and ``base_failed`` to every row.

    ``base_failed`` marks texts of fewer than 20 words, or with more than 30% of their
    words in repeated windows. ``toxic_words`` are in lower case. A null text counts as empty. Columns of the added names
    are replaced.
    """
    own = [c for c in docs.columns if c not in {*COUNTS, "base_failed"}]
    found = docs.select(*own, _statistics(F.coalesce(docs[text], F.lit("")), toxic_words).alias("_s"))
    return (
        found.select(*own, *[F.col(f"_s.{at}").alias(c) for c, at in COUNTS.items()])
        .withColumn("base_failed", (F.col("n_words") < 20)
                    | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))


def _per(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)




def tested_columns() -> dict[str, Column]:
    """What rules may test: shares and means, which do not depend on a text's length."""
    return {
        "symbols_per_word": _per("n_symbols", "n_words"),
        "capitals_per_char": _per("n_capitals", "word_chars"),
        "duplicate_lines_per_word": _per("n_dup_lines", "n_words"),
        "repeated_share": _per("n_repeat_words", "n_words"),
        "stutters_per_word": _per("n_stutters", "n_words"),
        "mean_word_length": _per("word_chars", "n_words"),
        "toxic_words_per_word": _per("n_toxic_words", "n_words"),
    }


@dataclass(frozen=True)
class Test:
    """One threshold test, such as symbols_per_word > 0.4."""

    name: str
    above: bool
    cut: float

    def column(self, columns: dict[str, Column]) -> Column:
        return columns[self.name] > self.cut if self.above else columns[self.name] <= self.cut

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.cut:.6g}"


Rule = tuple[Test, ...]


def _holds(rule: Rule, columns: dict[str, Column]) -> Column:
    out = F.lit(True)
    for test in rule:
        out = out & test.column(columns)
    return out


def _covered_by_any(rules: list[Rule], columns: dict[str, Column]) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | _holds(rule, columns)
    return out


def _best_test(rows: DataFrame, cuts: dict[str, list[float]]) -> Test | None:
    """The test with the greatest information gain for bad rows among ``rows``.

    One aggregation counts bad and good rows per statistic and bin, at most CUTS + 1 bins
    each; every threshold's coverage follows from these counts.
    """
    def cuts_below(name: str) -> Column:
        return F.size(F.filter(F.lit(cuts[name]), lambda cut: cut < F.col(name)))

    bins = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), cuts_below(name).alias("bin")) for name in cuts]))
    counts: dict[str, list[list[int]]] = {n: [[0, 0] for _ in range(len(e) + 1)] for n, e in cuts.items()}
    for r in (rows.select(bins.alias("b"), "bad").groupBy("b.name", "b.bin")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()):
        counts[r["name"]][r["bin"]] = [r["bad"], r["n"] - r["bad"]]
    best, best_gain = None, 1e-9
    for name, edges in cuts.items():
        bad, good = (sum(c[k] for c in counts[name]) for k in (0, 1))
        if not bad:
            return None
        below = [0, 0]
        for i, cut in enumerate(edges):
            below = [below[0] + counts[name][i][0], below[1] + counts[name][i][1]]
            for above, p, n in ((False, *below), (True, bad - below[0], good - below[1])):
                gain = p * (log2(p / (p + n)) - log2(bad / (bad + good))) if p else 0
                if gain > best_gain:
                    best, best_gain = Test(name, above, cut), gain
    return best


def _centred(rows: DataFrame, test: Test) -> Test:
    """The same test with its cut in the middle of the gap between rows on either side.

    Rows not seen yet may lie in the gap; halfway, neither side claims all of them.
    """
    value, low = F.col(test.name), F.col(test.name) <= test.cut
    below, above = rows.agg(F.max(F.when(low, value)), F.min(F.when(~low, value))).first()
    return test if below is None or above is None else Test(test.name, test.above, (below + above) / 2)


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_tests: int = 3,
                min_precision: float = 0.9, min_rows: int = 3) -> list[Rule]:
    """Rules that reject bad documents, from rows with the statistics and ``bad`` (0 or 1).

    A rule enters the list if at least ``min_precision`` of the rows it covers, and no
    fewer than ``min_rows`` bad ones, are bad. At most ``LABELLED_ROWS`` rows are used,
    the ones with the least key hashes. Without labelled rows, or with one label only,
    the list is empty and rejects nothing.
    """
    checkpoint_root(labelled.sparkSession)
    columns = tested_columns()
    rows = (labelled.where(F.col("bad").isNotNull())
            .select(F.xxhash64("doc_id").alias("order"), F.col("bad").cast("int").alias("bad"),
                    *[c.cast("double").alias(n) for n, c in columns.items()])
            .orderBy("order").limit(LABELLED_ROWS)
            .withColumn("grow", F.pmod(F.col("order"), F.lit(3)) > 0).coalesce(8).checkpoint())
    steps = [k / CUTS for k in range(1, CUTS)]
    quantiles = rows.groupBy("bad").agg(
        *[F.percentile_approx(n, steps, 10_000).alias(n) for n in columns]).collect()
    cuts = {n: sorted({v for r in quantiles for v in (r[n] or [])}) for n in columns}
    plain = {n: F.col(n) for n in columns}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(~_covered_by_any(rules, plain))
        rule: Rule = ()
        while len(rule) < max_tests:
            covered = left.where(_holds(rule, plain))
            test = _best_test(covered.where("grow"), cuts)
            if test is None:
                break
            rule += (_centred(covered, test),)
        if not rule:
            break
        # Pruning: the shortest beginning of the rule that is best on rows it was not grown on.
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = left.agg(*[F.struct(
            F.coalesce(F.sum(F.when(_holds(s, plain) & ~F.col("grow"), 2 * F.col("bad") - 1)), F.lit(0)),
            F.coalesce(F.sum(F.when(_holds(s, plain), F.col("bad"))), F.lit(0)),
            F.count(F.when(_holds(s, plain), 1))) for s in starts]).first()
        worth = [(net, -k) for k, (net, bad, n) in enumerate(seen)
                 if bad >= min_rows and bad >= min_precision * n]
        if not worth:
            break
        rules.append(starts[-max(worth)[1]])
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Position of the first rule that rejects a row, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_holds(rule, tested_columns()), F.lit(k)).otherwise(out)
    return out


def apply_rules(described: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule``, the rejecting rule's number, and ``kept`` to rows with statistics."""
    return (described.withColumn("rule", rule_number(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def _marked(labels: DataFrame) -> DataFrame:
    """(doc_id, bad, toxic) of the labelled rows to learn from: bad are those of low quality and toxic ones."""
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    marked = labels.select(
        "doc_id", F.when((F.col("quality") == 0) | toxic, 1).when(F.col("quality") == 1, 0).alias("bad"),
        toxic.cast("int").alias("toxic")).where("bad is not null")
    if marked.count() > LABELLED_ROWS:
        marked = marked.orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)
    return marked


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text) of the rows of ``docs`` to learn from, at most ``LABELLED_ROWS`` labels, stored.

    Both steps of learning can read these instead of the whole corpus.
    """
    checkpoint_root(docs.sparkSession)
    # The corpus may have far more partitions than labelled rows.
    return (docs.select("doc_id", "text").join(F.broadcast(_marked(labels).select("doc_id").distinct()), "doc_id", "left_semi")
            .checkpoint().coalesce(64))


def toxic_words_from_labels(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words typical of documents that ``labels`` (doc_id, quality, toxic) calls toxic, in lower case.

    They come from the rows that rules are grown on, so that the others can test them.
    """
    checkpoint_root(docs.sparkSession)
    known = (docs.select("doc_id", "text").join(_marked(labels), "doc_id")
             .where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
             .select("toxic", F.array_distinct(_plain_words(F.coalesce("text", F.lit("")))).alias("words")).checkpoint())
    n_toxic, n = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n:
        return []
    held = (known.select("toxic", F.explode("words").alias("word")).where("word != ''")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).checkpoint())
    # How much likelier the word's own share of toxic documents makes its counts than the share of all.
    usual, own, others = n_toxic / n, F.col("toxic") / F.col("n"), F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.log(own / usual) + F.when(others > 0, others * F.log((1 - own) / (1 - usual))).otherwise(0.0)
    typical = held.where((own >= TOXIC_SHARE) & (own > usual) & (evidence > log(max(1, held.count()) / TOXIC_CHANCE)))
    return sorted(r["word"] for r in typical.select("word").collect())


def rules_from_labels(docs: DataFrame, labels: DataFrame, toxic_words: Sequence[str] = ()) -> list[Rule]:
    """Learn from the rows of ``docs`` that ``labels`` (doc_id, quality, toxic) calls good or bad.

    Bad are documents of quality 0 and toxic ones; without a column ``toxic`` none is.
    Documents that fail the base tests are rejected anyway and teach nothing.
    """
    known = with_statistics(docs.select("doc_id", "text").join(_marked(labels).select("doc_id", "bad"), "doc_id"),
                            toxic_words=toxic_words)
    return learn_rules(known.where("not base_failed"))


def quality_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the learned verdict for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels")
    known = labelled_documents(docs, labels)
    toxic_words = toxic_words_from_labels(known, labels)
    rules = rules_from_labels(known, labels, toxic_words)
    return apply_rules(with_statistics(docs, toxic_words=toxic_words), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")
