"""Scores of whole texts under an interpolated bigram model of the corpus."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.storage import shared_store, stored, written
from clickpulse.llm.words import hash_strings, mixed, slices, split_words

# Counts of so many words at most go to every task; rarer words are joined.
TABLE_BITS = 23
# Counts of so many pairs at most go to every task: those with at least this share of all tokens.
FREQUENT_PAIRS = 1 << 20
PART_TOKENS = 1_000_000
# Text handled at a time: every token takes some hundred bytes of arrays beside the tables.
SLICE_BYTES = 4 << 20
_DOC_BITS = 64 - 2 * TABLE_BITS
_END = np.uint64(0x5EED0FE4D0FD0C5)  # stands for the end of a text, which no word hashes to but by chance
# Width of the bins of log(pair estimate / word estimate) that weights are learned from.
_RATIO_STEP = 0.05

# What a document is used for.
HELD_OUT, COUNTED, WEIGHING = 0, 1, 2


@dataclass(frozen=True)
class Totals:
    tokens: int
    words: int

    def word_share(self, count):
        """Add-one estimate of a word, which leaves a share for unknown ones."""
        return (count + 1.0) / (self.tokens + self.words + 1.0)


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes in order with their counts in all training texts and in those of fold COUNTED."""

    hashes: np.ndarray
    train: np.ndarray
    counted: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _sorted_table(path: str, names: list[str]) -> list[np.ndarray]:
    """Columns of a stored table of numbers, in order of the first as an unsigned number."""
    store, folder = shared_store(path)
    def read(name: str) -> np.ndarray:
        return pq.read_table(folder, columns=[name], filesystem=store, use_threads=False).column(0).to_numpy()

    keys = read(names[0]).view(np.uint64)
    order = np.argsort(keys)
    columns = [keys[order]]
    del keys
    columns += [read(name)[order] for name in names[1:]]
    pa.default_memory_pool().release_unused()
    return columns


@lru_cache(maxsize=1)
def _read_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(*_sorted_table(path, ["word", "train", "counted"]))


@lru_cache(maxsize=1)
def _read_model(vocabulary: str, pairs: str, weights: tuple[float, ...], totals: Totals) -> Model:
    return Model(_read_vocabulary(vocabulary), *_sorted_table(pairs, ["key", "count"]), np.array(weights), totals)


class InTasks:
    """A table that each Python worker reads once from the shared folder, so that it never passes through the driver."""

    def __init__(self, read, *args):
        self.read, self.args = read, args

    @property
    def value(self):
        return self.read(*self.args)


def _tokens(texts: pa.Array, values) -> tuple[np.ndarray, np.ndarray]:
    """A value for each token of each text, ends included, and each token's text number.

    ``values`` maps an array of distinct word hashes to the values.
    """
    flat, bounds = split_words(texts)
    coded = flat.dictionary_encode()
    found = values(np.append(hash_strings(coded.dictionary), _END))
    return (np.insert(found[:-1][coded.indices.to_numpy()], bounds[1:], found[-1]),
            np.repeat(np.arange(len(texts)), np.diff(bounds) + 1))


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text starts after an end."""
    return np.roll(tokens, 1)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with each column of counts summed."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], *(np.add.reduceat(c[order], starts) if len(starts) else c for c in counts)


class _Gathered:
    """Sums counts by key over the slices of a task, in bounded memory."""

    def __init__(self, most: int = 1_500_000):
        self.most, self.kept, self.rows = most, [], 0

    def add(self, *columns: np.ndarray):
        """Returns summed columns when enough have come together, else None."""
        self.kept.append(_summed(*columns))
        self.rows += len(self.kept[-1][0])
        if self.rows > self.most:
            merged = self.take()
            if len(merged[0]) > self.most // 2:
                return merged
            self.kept, self.rows = [merged], len(merged[0])
        return None

    def take(self):
        merged = _summed(*(np.concatenate(c) for c in zip(*self.kept))) if self.kept else None
        self.kept, self.rows = [], 0
        return merged


def _count_words(batches):
    gathered = _Gathered()

    def row(found):
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in found], ["word", "counted", "weighing", "held_out"])

    for batch in slices(batches, limit=SLICE_BYTES):
        words, text = _tokens(batch.column("text"), lambda hashes: hashes)
        fold = batch.column("fold").to_numpy()[text]
        if full := gathered.add(words, *((fold == f).astype(np.int64) for f in (COUNTED, WEIGHING, HELD_OUT))):
            yield row(full)
    if rest := gathered.take():
        yield row(rest)


def _packed(values: np.ndarray) -> bytes:
    """Compress numbers by their bytes, highest together; sorted ones should come as differences."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind=np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _by_part(keys: np.ndarray, parts: int):
    """Row numbers of each part that has keys, in their order."""
    part = (mixed(keys) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for number, (start, end) in enumerate(itertools.pairwise([0, *ends])):
        if end > start:
            yield number, order[start:end]


def _pair_keys(words: np.ndarray) -> np.ndarray:
    """Context and word as one number; only right where both are in the table."""
    return (_contexts(words).astype(np.uint64) << np.uint64(TABLE_BITS)) | words.astype(np.uint64)


def _count_pairs(vocabulary, parts: int):
    """Counts of word pairs within training texts, packed by part."""
    def rows(keys, counted, weighing):
        for part, at in _by_part(keys, parts):
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "keys": [_packed(np.diff(keys[at], prepend=np.uint64(0)))],
                "counted": [_packed(counted[at])], "weighing": [_packed(weighing[at])]})

    def run(batches):
        gathered, table = _Gathered(), vocabulary.value
        for batch in slices(batches, limit=SLICE_BYTES):
            words, text = _tokens(batch.column("text"), table.find)
            fold = batch.column("fold").to_numpy()[text]
            use = (words >= 0) & (_contexts(words) >= 0) & (fold != HELD_OUT)
            keys, fold = _pair_keys(words)[use], fold[use]
            if full := gathered.add(keys, (fold == COUNTED).astype(np.int64), (fold == WEIGHING).astype(np.int64)):
                yield from rows(*full)
        if rest := gathered.take():
            yield from rows(*rest)
    return run


def _buckets(context_count: np.ndarray) -> np.ndarray:
    """Contexts share a weight by the power of two of their frequency."""
    return np.log2(context_count + 1.0).astype(np.int64)


def _ratio_bins(pair, context, word, totals: Totals) -> np.ndarray:
    """How much likelier the pair estimate makes a word, as a bin; -10,000 for unseen pairs."""
    ratio = pair / np.maximum(context, 1) / totals.word_share(word)
    return np.where(pair > 0, np.round(np.log(np.maximum(ratio, 1e-300)) / _RATIO_STEP), -10_000).astype(np.int64)


_FOUND = "kind string, key long, bin long, count double"


def _evidence(pair, context, word, weighing, totals: Totals) -> pa.Table:
    """Held-out counts by context bucket and ratio bin."""
    use = weighing > 0
    keys = (_buckets(context[use]) << 32) + _ratio_bins(pair[use], context[use], word[use], totals) + 100_000
    keys, counts = _summed(keys, weighing[use].astype(float))
    return pa.table({"kind": pa.array(["evidence"] * len(keys), pa.string()), "key": keys >> 32,
                     "bin": (keys & 0xFFFFFFFF) - 100_000, "count": counts})


def _merge_pairs(vocabulary, totals: Totals, least: float):
    """From a part's pair counts: held-out evidence, and the pairs with ``least`` counts."""
    def run(table: pa.Table) -> pa.Table:
        known = vocabulary.value
        rows = table.to_pylist()
        keys, counted, weighing = _summed(
            np.concatenate([np.cumsum(_unpacked(r["keys"]), dtype=np.uint64) for r in rows]),
            *(np.concatenate([_unpacked(r[c], np.int64) for r in rows]) for c in ("counted", "weighing")))
        context, word = keys >> np.uint64(TABLE_BITS), keys & np.uint64((1 << TABLE_BITS) - 1)
        often = counted + weighing >= least
        return pa.concat_tables([
            _evidence(counted, known.counted[context], known.counted[word], weighing, totals),
            pa.table({"kind": pa.array(["pair"] * int(often.sum()), pa.string()), "key": keys[often].view(np.int64),
                      "bin": np.zeros(int(often.sum()), np.int64), "count": (counted + weighing)[often].astype(float)})])
    return run


def learn_weights(evidence: list[tuple[int, int, float]], rounds: int = 200) -> np.ndarray:
    """The pair estimate's weight in each context bucket, by expectation-maximisation.

    ``evidence`` has rows (bucket, ratio bin, held-out count).  A bucket without
    evidence takes the weight of the nearest bucket below, or else above; with
    no evidence at all the pair estimate has no weight.
    """
    weights = np.full(64, np.nan)
    for bucket in {b for b, _, _ in evidence}:
        bins, counts = np.array([(r, n) for b, r, n in evidence if b == bucket], float).T
        ratio = np.where(bins > -10_000, np.exp(bins * _RATIO_STEP), 0.0)
        weight = 0.5
        for _ in range(rounds):
            weight = float((counts * weight * ratio / (weight * ratio + 1 - weight)).sum() / counts.sum())
            weight = min(max(weight, 1e-6), 1 - 1e-6)
        weights[bucket] = weight
    known = np.flatnonzero(~np.isnan(weights))
    if not len(known):
        return np.zeros(64)
    nearest = np.maximum(np.searchsorted(known, np.arange(64), side="right") - 1, 0)
    return weights[known[nearest]]


def _log_chance(pair, context, word, weights: np.ndarray, totals: Totals) -> np.ndarray:
    """log10 of the interpolated estimate; an unseen context leaves the word estimate alone."""
    weight = np.where(context > 0, weights[_buckets(context)], 0.0)
    return np.log10(weight * pair / np.maximum(context, 1) + (1 - weight) * totals.word_share(word))


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    pairs: np.ndarray
    pair_counts: np.ndarray
    weights: np.ndarray
    totals: Totals

    def frequent(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where keys are in the table of frequent pairs, and their counts there."""
        if not len(self.pairs):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return self.pairs[at] == keys, self.pair_counts[at]

    def chance(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        train = self.vocabulary.train
        return _log_chance(counts, train[keys >> np.uint64(TABLE_BITS)], train[keys & np.uint64((1 << TABLE_BITS) - 1)],
                           self.weights, self.totals)


def _row_keys(batch: pa.RecordBatch) -> np.ndarray:
    """A hash of each row's id and text, by which its partial scores meet."""
    ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
    return np.array([xxhash.xxh3_64_intdigest(f"{i}\0{t}") for i, t in zip(ids, texts)], np.uint64).view(np.int64)


def _score_here(model):
    """What a task can score alone: words in the table, and frequent pairs."""
    def run(batches):
        m = model.value
        for batch in slices(batches, limit=SLICE_BYTES):
            words, text = _tokens(batch.column("text"), m.vocabulary.find)
            total = lambda values, use: np.bincount(text[use], values[use], len(batch)).astype(float)
            listed = words >= 0
            counts = np.where(listed, m.vocabulary.train[words], 0) if len(m.vocabulary.train) else np.zeros(len(words))
            keys = _pair_keys(words)
            often, pair_counts = m.frequent(keys)
            often &= listed & (_contexts(words) >= 0)
            score = np.zeros(len(words))
            score[often] = m.chance(keys[often], pair_counts[often])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(batch.column("fold").to_numpy() == HELD_OUT), pa.array(_row_keys(batch)),
                 pa.array(np.bincount(text, minlength=len(batch)).astype(np.int64)),
                 pa.array(total(counts > 0, listed).astype(np.int64)),
                 pa.array(total(np.log10(m.totals.word_share(counts)), listed)), pa.array(total(score, often))],
                ["doc_id", "held_out", "row_key", "n_tokens", "n_known", "base_score", "score"])
    return run


def _send_pairs(model, parts: int):
    """All other pairs of listed words, packed by part with the text they are from.

    ``origin`` names the slice of texts; one of its rows has the texts' keys.
    """
    def run(batches):
        m = model.value
        for batch in slices(batches, limit=SLICE_BYTES):
            words, text = _tokens(batch.column("text"), m.vocabulary.find)
            keys = _pair_keys(words)
            use = np.flatnonzero((words >= 0) & (_contexts(words) >= 0) & ~m.frequent(keys)[0])
            keys, text = keys[use], text[use].astype(np.uint64)
            row_keys, train = _row_keys(batch), (batch.column("fold").to_numpy() != HELD_OUT).astype(np.uint8)
            origin = xxhash.xxh3_64_intdigest(row_keys.tobytes()) - (1 << 63)
            for number, (part, at) in enumerate(_by_part(keys, parts)):
                entries = np.sort((text[at] << np.uint64(2 * TABLE_BITS)) | keys[at])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "origin": pa.array([origin], pa.int64()),
                    "entries": [_packed(np.diff(entries, prepend=np.uint64(0)))],
                    "rows": [b"" if number else row_keys.tobytes()], "train": [train[np.unique(text[at]).astype(np.int64)].tobytes()]})
    return run


def _score_pairs(model):
    """For each slice of texts, the sums of its pairs in this part."""
    def run(table: pa.Table) -> pa.Table:
        m, keys, texts, numbers, train, ends = model.value, [], [], [], [], [0]
        received = table.to_pylist()
        for r in received:
            entries = np.cumsum(_unpacked(r["entries"]), dtype=np.uint64)
            text = entries >> np.uint64(2 * TABLE_BITS)
            keys.append(entries & np.uint64((1 << 2 * TABLE_BITS) - 1))
            numbers.append(np.unique(text))
            texts.append(ends[-1] + np.searchsorted(numbers[-1], text))
            train.append(np.frombuffer(r["train"], np.uint8))
            ends.append(ends[-1] + len(numbers[-1]))
        keys, texts, train = map(np.concatenate, (keys, texts, train))
        order = np.argsort(keys, kind="stable")
        keys, texts = keys[order], texts[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(train[texts].astype(np.int64), starts)
        chance = np.repeat(m.chance(keys[starts], counts), np.diff(np.append(starts, len(keys))))
        sums = np.bincount(texts, chance, ends[-1]).astype(float)
        return pa.table({
            "origin": pa.array([r["origin"] for r in received], pa.int64()), "rows": pa.array([r["rows"] for r in received], pa.binary()),
            "texts": [_packed(np.diff(n, prepend=np.uint64(0))) for n in numbers],
            "sums": [sums[start:end].tobytes() for start, end in itertools.pairwise(ends)]})
    return run


def _gather_scores(table: pa.Table) -> pa.Table:
    """The scores of a slice's texts, summed over all parts."""
    received = table.to_pylist()
    row_keys = np.frombuffer(next(r["rows"] for r in received if r["rows"]), np.int64)
    score = np.zeros(len(row_keys))
    for r in received:
        score[np.cumsum(_unpacked(r["texts"]), dtype=np.uint64).astype(np.int64)] += np.frombuffer(r["sums"])
    # Slices with the same rows come together; each of their rows takes its part again.
    times = sum(bool(r["rows"]) for r in received)
    return pa.table({"row_key": np.tile(row_keys, times), "score": np.tile(score / times, times)})


def _send_rare(vocabulary):
    """Pairs with a word outside the table, and such words alone (context 0)."""
    def run(batches):
        table = vocabulary.value
        for batch in slices(batches, limit=SLICE_BYTES):
            words, text = _tokens(batch.column("text"), lambda hashes: hashes)
            missing, _ = _tokens(batch.column("text"), lambda hashes: table.find(hashes) < 0)
            use = missing | _contexts(missing)
            row_keys, fold = _row_keys(batch)[text[use]], batch.column("fold").to_numpy()[text[use]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_keys), pa.array(_contexts(words)[use].view(np.int64)), pa.array(words[use].view(np.int64)),
                 pa.array(missing[use]), pa.array(fold)], ["row_key", "context", "word", "missing", "fold"])
    return run


def _rare_evidence(totals: Totals):
    def run(frames):
        for f in frames:
            yield from _evidence(*(f[c].to_numpy() for c in ("counted", "context_counted", "word_counted", "weighing")),
                                 totals).to_batches()
    return lambda batches: run(b.to_pandas() for b in batches)


def _score_rare(weights: np.ndarray, totals: Totals):
    def run(batches):
        for b in batches:
            pair, context, word = (b.column(c).to_numpy() for c in ("pair", "context_train", "word_train"))
            missing = b.column("missing").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [b.column("row_key"), pa.array((missing & (word > 0)).astype(np.int64)),
                 pa.array(np.where(missing, np.log10(totals.word_share(word)), 0.0)),
                 pa.array(_log_chance(pair, context, word, weights, totals))], ["row_key", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, fold, id_col: str = "doc_id", text_col: str = "text",
                table_words: int = 1 << TABLE_BITS, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Score every text under a bigram model with deleted interpolation.

    ``fold`` is a column: HELD_OUT texts are only scored, COUNTED and WEIGHING
    ones train the model.  Tokens are words (A-Z lower-cased) and one end for
    each text.  The chance of a token mixes its share among the followers of
    the token before with its share of all tokens (add-one).  The mixture weight depends on how
    frequent the token before is; expectation-maximisation learns it from the
    WEIGHING texts with counts of the COUNTED ones.  Final counts take both.

    Returns for each row ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``; scores are log10 of the text's probability, the base
    one from word shares alone.  A null text has only its end.  Repeated rows
    each get their score.  An empty table gives no rows.

    Counts cover the whole corpus.  Tasks hold the counts of the most frequent
    words and pairs, up to ``table_words`` and ``frequent_pairs``; whatever has
    less frequent ones is counted and scored through shuffles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), fold.cast("int").alias("fold"))
    counts = stored(
        docs.select("text", "fold").mapInArrow(_count_words, "word long, counted long, weighing long, held_out long")
        .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("counted", "weighing", "held_out")))
        .withColumn("total", F.expr("counted + weighing + held_out")), "lm-words")
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("counted", "weighing")),
                      F.count_if(F.col("counted") > 0), F.count_if(F.expr("counted + weighing > 0")), F.count("*")).first()
    first, totals = Totals(sums[0], sums[2]), Totals(sums[0] + sums[1], sums[3])

    least = 1
    if sums[4] > table_words:  # the least frequency that at most table_words words reach
        common = F.floor(F.log2("total") * 16)
        steps = counts.groupBy(common.alias("step")).agg(F.count("*").alias("n"), F.max("total").alias("top")).orderBy(
            F.desc("step")).collect()
        least, room = steps[0]["top"] + 1, table_words
        for below, step in itertools.zip_longest(steps[1:], steps):
            room -= step["n"]
            if room < 0:
                break
            least = below["top"] + 1 if below else 1
    small = "int" if totals.tokens < 1 << 31 else "long"  # each task holds the table
    vocabulary = written(counts.where(F.col("total") >= least).select(
        "word", F.expr("counted + weighing").cast(small).alias("train"), F.col("counted").cast(small).alias("counted")), "lm-vocabulary")
    complete = least == 1

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), totals.tokens // PART_TOKENS + 1)
    shared = InTasks(_read_vocabulary, vocabulary)
    found = stored(
        docs.where(F.col("fold") != HELD_OUT).select("text", "fold")
        .mapInArrow(_count_pairs(shared, parts), "part int, keys binary, counted binary, weighing binary")
        .groupBy("part").applyInArrow(_merge_pairs(shared, first, max(1.0, totals.tokens / frequent_pairs)), _FOUND), "lm-pairs")
    evidence = found.where("kind = 'evidence'")
    if not complete:
        names = lambda side: counts.select(F.col("word").alias(side), *(c.alias(f"{side}_{n}") for n, c in (
            ("train", F.expr("counted + weighing")), ("counted", F.col("counted")))))
        rare = stored(docs.mapInArrow(_send_rare(shared), "row_key long, context long, word long, missing boolean, fold int"), "lm-rare")
        rare_pairs = stored(
            rare.groupBy("context", "word").agg(F.count_if(F.col("fold") == COUNTED).alias("counted"),
                                                F.count_if(F.col("fold") == WEIGHING).alias("weighing"))
            .join(names("context"), "context").join(names("word"), "word"), "lm-rare-pairs")
        evidence = evidence.unionByName(rare_pairs.mapInArrow(_rare_evidence(first), _FOUND))
    weights = learn_weights([tuple(r) for r in evidence.groupBy("key", "bin").agg(F.sum("count")).collect()])

    pairs = written(found.where("kind = 'pair'").select("key", "count"), "lm-frequent-pairs")
    model = InTasks(_read_model, vocabulary, pairs, tuple(weights.tolist()), totals)

    rows = stored(docs.mapInArrow(_score_here(model), T.StructType([
        docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("row_key", "n_tokens", "n_known")),
        *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score"))])), "lm-rows")
    more = (
        docs.mapInArrow(_send_pairs(model, parts), "part int, origin long, entries binary, rows binary, train binary")
        .groupBy("part").applyInArrow(_score_pairs(model), "origin long, rows binary, texts binary, sums binary")
        .groupBy("origin").applyInArrow(_gather_scores, "row_key long, score double")
        .select("row_key", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), "score"))
    if not complete:
        more = more.unionByName(
            rare.join(rare_pairs.withColumn("pair", F.expr("counted + weighing")), ["context", "word"])
            .select("row_key", "missing", "pair", "context_train", "word_train")
            .mapInArrow(_score_rare(weights, totals), "row_key long, n_known long, base_score double, score double"))
    # Rows repeated with id and text share a key: each takes an equal part of what came for it.
    copies = rows.groupBy("row_key").agg(F.count("*").alias("copies"))
    more = more.groupBy("row_key").agg(*(F.sum(c).alias(f"more_{c}") for c in ("n_known", "base_score", "score"))).join(copies, "row_key")
    both = lambda c: F.col(c) + F.coalesce(F.col(f"more_{c}") / F.col("copies"), F.lit(0.0))
    return rows.join(more, "row_key", "left").select(
        "doc_id", "held_out", "n_tokens", both("n_known").cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), both("base_score").alias("base_score"), both("score").alias("score"))
