"""The whole preparation of a small corpus against a plain Python version."""

import collections
import os
import random
import re

import pytest

import corpus_pipeline
from clickpulse.llm import exact_dedup, jaccard_join, membership
from clickpulse.llm.storage import number_rows

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def _documents() -> list[tuple]:
    """Invented texts with exact and near copies, short ones, repeated rows and nulls."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(60)]
    for text in texts[:20]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "changed"
        texts += [text.replace(" ", "\n ", 2), " ".join(changed)]
    texts += [None, "", "too short", "again and again " * 40]
    rows = [(k, t, "en", f"s{k % 3}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[5], "en", "s1", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_documents(), "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(
        os.path.join(path, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def _good(row) -> bool:
    words = WORD.findall(row[1] or "")
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    return len(words) >= 50 and 100 * len(repeated) <= 50 * len(words)


def _order(row):
    return row[0] is None, row[0] or 0


def _one_of_equal(rows):
    kept = {}
    for row in sorted(rows, key=_order):
        kept.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", row[1] or ""), row)
    return list(kept.values())


def _one_of_similar(rows):
    rows = sorted(rows, key=_order)
    sets = [set(zip(*(WORD.findall(r[1])[k:] for k in range(5)))) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return [row for k, row in enumerate(rows) if group[k] == k]


def test_every_stage_keeps_what_it_should(spark, folder):
    expected = [r for r in _documents() if _good(r)]
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    for (name, stage), reduce_rows in zip(corpus_pipeline.STAGES, (list, _one_of_equal, _one_of_similar)):
        path = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(path)
        docs, expected = spark.read.parquet(path), reduce_rows(expected)
        assert docs.columns == columns
        assert collections.Counter(map(tuple, docs.collect())) == collections.Counter(expected), name
    assert 55 < len(expected) < 65


def test_packed_tokens_are_those_of_the_kept_texts(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r[0] for r in _one_of_similar(_one_of_equal(filter(_good, _documents())))}
    assert {r.doc_id for r in packed} == kept
    places = collections.defaultdict(list)
    for row in packed:
        places[row.sequence_id].append((row.offset, row.length))
    for pieces in places.values():
        assert sum(length for _, length in pieces) == max(offset + length for offset, length in pieces) <= 2048


def test_rows_are_dropped_by_id(spark, monkeypatch):
    docs = spark.range(3000).withColumnRenamed("id", "row_id").selectExpr("row_id", "struct(row_id AS word) AS doc").persist()
    odd = docs.where("row_id % 3 = 1").select("row_id")
    for bits in (26, 11):  # with room for all ids, and with so little that most rows are marked by chance
        monkeypatch.setattr(membership, "FILTER_BITS", bits)
        left = membership.without_rows(docs, odd)
        assert sorted(r.row_id for r in left.collect()) == [k for k in range(3000) if k % 3 != 1]
    assert membership.without_rows(docs, odd.limit(0)).count() == 3000


def test_scanned_tables_need_no_copy(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = number_rows(docs, scanned=True)
    assert rows.select("row_id").distinct().count() == docs.count()
    assert {(r.row_id, r.doc) for r in rows.collect()} == {(r.row_id, r.doc) for r in rows.repartition(3).collect()}
    for keep_one in (exact_dedup.without_copies, jaccard_join.without_near_copies):
        assert collections.Counter(keep_one(docs, scanned=True).collect()) == collections.Counter(keep_one(docs).collect())
