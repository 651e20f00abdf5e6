"""Quality rules learned from labelled documents as a readable decision list."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.words import rolling_hashes, slices, split_words

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_lines", "n_distinct_words")
# Labelled rows that rules are learned from, or about so many.
LABELLED_ROWS = 20_000


def _repeated(codes: np.ndarray) -> int:
    """Words that lie in three-word windows found twice or more."""
    if len(codes) < 4:
        return 0
    windows = rolling_hashes(codes, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[k:len(codes) - 2 + k] |= found
    return int(covered.sum())


def _duplicate_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines)), len(lines)


def _count(batches):
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        words, bounds = split_words(texts, lower=False)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.uint64)
        before = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
        lines = [_duplicate_lines(t) for t in texts.to_pylist()]
        each = [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        columns = (
            np.diff(bounds), before[bounds[1:]] - before[bounds[:-1]],
            pc.count_substring_regex(texts, f"[{SYMBOLS}]"), [d for d, _ in lines], [_repeated(c) for c in each],
            pc.utf8_length(texts), [n for _, n in lines], [len(np.unique(c)) for c in each])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c).cast(pa.int64()) for c in columns)], ["doc_id", *COUNTS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text: ``doc_id`` and the columns ``COUNTS``.

    Words are runs of characters other than space and U+0009 to U+000D.
    ``word_chars`` counts their code points, ``n_symbols`` the characters of
    ``SYMBOLS``, ``n_dup_lines`` the lines with a word that repeat an earlier
    line, ``n_repeat_words`` the words in three-word windows found twice or
    more.  One row for each input row; a null text counts as empty.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_count, T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def base_failed() -> Column:
    """Texts of under 50 words, or with more than half their words in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def ratios() -> dict[str, Column]:
    """What the rules test, as expressions over the counts."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"), "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words, "duplicate_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words, "distinct_words": F.col("n_distinct_words") / words,
        "words_per_line": F.col("n_words") / lines,
    }


@dataclass(frozen=True)
class Test:
    """One threshold test: ``name >= limit`` or ``name < limit``."""

    name: str
    at_least: bool
    limit: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.name] >= self.limit if self.at_least else table[self.name] < self.limit

    def column(self) -> Column:
        value = ratios()[self.name]
        return value >= F.lit(self.limit) if self.at_least else value < F.lit(self.limit)


def _precision(hits: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad rows among the hits, held down where there are few."""
    return (hits & bad).sum() / (hits.sum() + 2.0)


def _holds(tests: list[Test], table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for test in tests:
        rows = rows & test.holds(table)
    return rows


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> list[Test]:
    """Add the test with the largest information gain until only bad rows are left."""
    tests: list[Test] = []
    while (rows & ~bad).any() and len(tests) < 4:
        best, now = (0.0, None), np.log2(max(_precision(rows, bad), 1e-9))
        for name, values in table.items():
            for limit in np.unique(np.quantile(values[rows & bad], np.linspace(0, 1, 33))):
                for at_least in (True, False):
                    test = Test(name, at_least, float(limit))
                    hits = rows & test.holds(table)
                    gain = (hits & bad).sum() * (np.log2(max(_precision(hits, bad), 1e-9)) - now)
                    if gain > best[0] + 1e-9:
                        best = gain, test
        if best[1] is None:
            break
        tests.append(best[1])
        rows = rows & best[1].holds(table)
    return tests


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                least_rows: int = 5, seed: int = 7) -> list[list[Test]]:
    """Learn an ordered list of rules that find bad rows, by sequential covering.

    Two thirds of the rows grow a conjunction of thresholds; the rest prune its
    last tests as long as that keeps its precision.  A rule enters the list if
    at least ``precision`` of its hits on the pruning rows are bad; then the
    rows that it covers go and the next rule is learned.  Without bad rows, or
    with too few, the list is empty.
    """
    grows = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while (left & grows & bad).sum() >= least_rows:
        tests = _grow(table, bad, left & grows)
        scores = [_precision(_holds(tests[:k], table, left & ~grows), bad) for k in range(1, len(tests) + 1)]
        tests = tests[:int(np.argmax(scores)) + 1] if scores else []
        hits = _holds(tests, table, left & ~grows)
        if not tests or hits.sum() < 2 or (hits & bad).sum() < precision * hits.sum():
            break
        rules.append(tests)
        left &= ~_holds(tests, table, left)
    return rules


def rejected_by(rules: list[list[Test]]) -> Column:
    """The number of the first rule that holds, as one conditional expression; else null."""
    verdict = F.lit(None).cast("int")
    for number, tests in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for test in tests:
            holds = holds & test.column()
        verdict = F.when(holds, F.lit(number)).otherwise(verdict)
    return verdict


def spread_labels(labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """About ``labelled_rows`` ids with their ``quality``, spread over all that have one.

    Of an id's labels the lowest counts.  The hash of an id decides, so the same
    ids are chosen wherever they lie.
    """
    labels = labels.where(F.col(quality_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled_id"), F.col(quality_col).alias("quality"))
    share = min(1.0, labelled_rows / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return labels.where(chosen).groupBy("labelled_id").agg(F.min("quality").alias("quality"))


def learn_from(statistics: DataFrame) -> list[list[Test]]:
    """Rules learned from the text statistics of labelled documents that pass the base test; quality 0 is bad."""
    sample = statistics.where(~base_failed()).select(*(c.alias(n) for n, c in ratios().items()), "quality").orderBy(
        F.xxhash64("doc_id"), "n_chars").toPandas()
    return learn_rules({name: sample[name].to_numpy(float) for name in ratios()}, sample["quality"].to_numpy() == 0)


def learned_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[list[Test]]:
    """Rules learned from the labelled documents of ``docs``; only their texts are read for it."""
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(spread_labels(labels, id_col)), F.col("doc_id") == F.col("labelled_id"))
    named = text_statistics(chosen.select(F.struct("doc_id", "quality").alias("doc_id"), "text"))
    return learn_from(named.select("doc_id.doc_id", "doc_id.quality", *COUNTS))


def verdicts(statistics: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the number of the one that rejects the text) and ``kept`` to text statistics.

    Without rules, every document that passes the base test is kept.
    """
    return statistics.withColumn("base_failed", base_failed()).withColumn("rule", rejected_by(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge(statistics: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Learn rules from the rows of ``statistics`` that ``labels`` names, and judge all rows."""
    chosen = F.broadcast(spread_labels(labels, labelled_rows=labelled_rows))
    return verdicts(statistics, learn_from(statistics.join(chosen, F.col("doc_id") == F.col("labelled_id"))))


def without_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that the base test or a learned rule rejects.

    Each row is judged where its text is read, so no text is moved.
    """
    rules = learned_rules(docs, labels, id_col, text_col)
    whole = docs.select(F.struct("*").alias("doc_id"), F.col(text_col).alias("text"))
    return verdicts(text_statistics(whole), rules).where("kept").select("doc_id.*")
