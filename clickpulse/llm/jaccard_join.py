"""Groups of documents whose word shingles overlap, by an exact similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.components import connected_components
from clickpulse.llm.membership import Membership, without_rows
from clickpulse.llm.storage import number_rows, stored
from clickpulse.llm.words import rolling_hashes, slices, word_hashes

# Share of the shingle space read by the first, cheap pass.
FIRST_PASS = 1 / 3
# Longs in the parity sketch of a set.
SKETCH_LONGS = 16
# What a set costs in a list of single shingles, in rows of shingle pairs: its own
# row, the comparison with the list's leader, and its share of later comparisons.
LIST_COST = 4


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    hashes, bounds = word_hashes(batch.column("text"))
    windows = rolling_hashes(hashes, width)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            found = np.sort(windows[start:end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > start:
            yield rolling_hashes(hashes[start:end], end - start)
        else:
            yield windows[:0]


def _set_id(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _sketch(found: np.ndarray) -> np.ndarray:
    """For each of 1,024 slots, whether an odd number of shingles falls there.

    A shingle that only one of two sets has changes one slot, so the sketches of
    two sets differ in at most as many slots as the sets differ in shingles.
    """
    odd = np.bincount((found & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profile(width: int):
    def run(batches):
        for batch in slices(batches):
            sets = [(len(s), _set_id(s) if len(s) else None) for s in _sets(batch, width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([i for _, i in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])
    return run


def _first_shingles(width: int):
    """The shingles in the lowest part of the hash space, with their set."""
    limit = np.uint64(int(FIRST_PASS * 2.0**64))

    def run(batches):
        for batch in slices(batches):
            seen = {}
            for s in _sets(batch, width):
                if len(s):
                    seen[_set_id(s)] = s[:np.searchsorted(s, limit)]
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(seen.values())).view(np.int64)),
                     pa.array(np.repeat(np.fromiter(seen, np.int64, len(seen)), [len(s) for s in seen.values()]))],
                    ["shingle", "set_id"])
    return run


def _candidate_sets(width: int, members: Membership):
    """Whole shingle sets of the texts that may have a partner, once for each slice."""
    def run(batches):
        for batch in slices(batches):
            seen = {}
            for s in _sets(batch, width):
                if len(s):
                    seen[_set_id(s)] = s
            ids = np.fromiter(seen, np.int64, len(seen))
            found = [(i, seen[i]) for i in ids[members.has(ids)].tolist()]
            if found:
                ends = np.cumsum([0] + [len(s) for _, s in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in found], pa.int64()), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate([s for _, s in found]).view(np.int64))),
                     pa.array([_sketch(s) for _, s in found], pa.list_(pa.int64()))],
                    ["set_id", "shingles", "sketch"])
    return run


def _least_overlap(n: Column, percent: int) -> Column:
    """The fewest shingles that a set of ``n`` shares with any partner."""
    return F.ceil(n * percent / 100)


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """The shared shingles of each set, rarest first, cut to where a partner must show.

    Shingles of one set only come first in the order and can't be shared, so a
    set with enough of them has no partner and goes.  Two similar sets share a
    shingle among the first ``n - least + 1`` of each, and two shingles among
    the first ``n - least + 2``.  ``centre`` says how common a set's shingles are.
    """
    each = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    centre = F.aggregate("ranked", F.lit(0).cast("long"), lambda t, x: t + x["df"]) / F.col("n")
    spare = F.col("n") - _least_overlap(F.col("n"), percent) - (F.col("n") - F.size("ranked"))
    return (
        each.join(common, "shingle")
        .groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("ranked"))
        .withColumn("spare", spare)
        .where("spare >= 0")
        .select("set_id", "n", centre.alias("centre"), F.slice("ranked", 1, F.col("spare").cast("int") + 2).alias("ranked"),
                (F.col("spare") + 1).cast("int").alias("singles"))
    )


def _boundary(ranked: DataFrame) -> int:
    """The largest set size for which shingle pairs cost less than inverted lists.

    Costs are summed by power of two of the size: rows made from pairs of
    shingles for the sets up to the boundary, places in lists for the sets above
    it.  A set is compared with the leader of a list, not with the whole list, so
    a place costs the same in a short list and in a long one.
    """
    m = F.size("ranked").cast("long")
    costs = sorted(
        ranked.groupBy(F.ceil(F.log2("n")).alias("power"))
        .agg(F.sum(m * (m - 1) / 2), F.sum("singles") * LIST_COST).collect()
    )
    best, boundary, total = sum(c[2] for c in costs), 0, 0
    for k, (power, pairs, _) in enumerate(costs):
        total += pairs
        if total + sum(c[2] for c in costs[k + 1:]) < best:
            best, boundary = total + sum(c[2] for c in costs[k + 1:]), 2 ** int(power)
    return boundary


def _lists(ranked: DataFrame, percent: int) -> DataFrame:
    """Sets under the keys where partners meet: ``key``, ``set_id``, ``n``, ``centre``.

    Light sets (up to the boundary) are listed under every pair of their first
    shingles, heavy ones under single shingles.  A light set that is large
    enough to have a heavy partner is listed under single shingles as well.
    """
    boundary = _boundary(ranked)
    pairs = F.flatten(F.transform("ranked", lambda x, i: F.transform(
        F.slice("ranked", i + 2, F.greatest(F.size("ranked") - i - 1, F.lit(0))),
        lambda y: F.xxhash64(x["shingle"], y["shingle"]))))
    light = ranked.where(F.col("n") <= boundary).select("set_id", "n", "centre", F.explode(pairs).alias("key"))
    heavy = ranked.where(F.col("n") * 100 >= (boundary + 1) * percent).select(
        "set_id", "n", "centre", F.explode(F.slice("ranked", 1, F.col("singles"))["shingle"]).alias("key"))
    return light.unionByName(heavy)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough, by counting their common shingles."""
    of = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - both
    return pairs.join(of("a"), "a").join(of("b"), "b").where(both * 100 >= union * percent).select("a", "b")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _with_leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Each set paired with the most central set of each of its lists.

    Among copies with changes of their own, that is the one nearest to what they
    were copied from.  A list of k sets gives k - 1 pairs at most.
    """
    leaders = lists.groupBy("key").agg(F.max(F.struct("centre", "set_id", "n")).alias("lead"))
    return (
        lists.join(leaders, "key")
        .where((F.col("set_id") != F.col("lead.set_id")) & _sizes_fit(F.col("n"), F.col("lead.n"), percent))
        .select(F.col("lead.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    )


def _unsettled(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists whose sets are not all in one component yet, with components.

    ``main`` is the component of the list's most central set.
    """
    named = lists.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    split = named.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.struct("centre", "component"))["component"].alias("main")).where("low <> high")
    return named.join(split.select("key", "main"), "key")


def _across(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of a list that lie in different components and may be similar.

    Sizes and sketches rule out most pairs inside the join, without error.
    """
    lists = lists.join(sets.select("set_id", "sketch"), "set_id")
    left = lists.where("component <> main").select(
        "key", *(F.col(c).alias(f"a_{c}") for c in ("set_id", "n", "component", "sketch")))
    apart = reduce(add, (F.bit_count(F.col("a_sketch")[k].bitwiseXOR(F.col("sketch")[k])) for k in range(SKETCH_LONGS)))
    return (
        left.join(lists, "key")
        .where((F.col("a_component") != F.col("component")) & _sizes_fit(F.col("a_n"), F.col("n"), percent)
               & (apart * (100 + percent) <= (F.col("a_n") + F.col("n")) * (100 - percent)))
        .select(F.least("a_set_id", "set_id").alias("a"), F.greatest("a_set_id", "set_id").alias("b")).distinct()
    )


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct ``shingle_words``-word shingles (A-Z
    lower-cased); a shorter text is one shingle as a whole.  Two documents link
    when their sets reach the similarity, and a group is all that links reach.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of the group.  Null and empty texts have
    no shingles and are alone; equal texts are one set, so copies cost nothing
    beyond their own row; rows with a repeated id each get a row; a null id is
    never a group's smallest unless all its ids are null.  Other columns of
    ``docs`` are not read.

    The join is size-aware: small sets meet under pairs of shingles, large sets
    in the inverted lists of single ones, with the boundary set by cost.  Before
    that, two passes drop sets that have too many shingles of their own to be
    similar to anything.  In each list, sets first meet the most central one;
    after that only pairs in different components are compared, and all of those
    are, so no link that joins two groups is lost.  Sets and shingles are compared
    by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = docs.select("text")
    profile = stored(docs.mapInArrow(_profile(shingle_words), T.StructType([
        docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())])),
        "jaccard-profile")

    alone = (
        texts.mapInArrow(_first_shingles(shingle_words), "shingle long, set_id long")
        .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
        .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("own"))
    )
    hopeful = stored(
        profile.where("n_shingles > 0").groupBy("set_id").agg(F.max("n_shingles").alias("n"))
        .join(alone, "set_id", "left")
        .where(F.col("n") - F.coalesce("own", F.lit(0)) >= _least_overlap(F.col("n"), percent))
        .select("set_id"), "jaccard-candidates")
    members = Membership(hopeful, "set_id")
    sets = texts.mapInArrow(_candidate_sets(shingle_words, members), "set_id long, shingles array<long>, sketch array<long>")
    if members.crowded:
        sets = sets.join(hopeful, "set_id", "left_semi")
    sets = stored(sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"), F.first("sketch").alias("sketch")), "jaccard-sets")

    ranked = stored(_ranked(sets, percent), "jaccard-ranked")
    sets = sets.join(ranked, "set_id", "left_semi")
    lists = stored(_lists(ranked, percent), "jaccard-lists")
    components = connected_components(stored(_links(_with_leaders(lists, percent), sets, percent), "jaccard-links"))
    open_lists = stored(_unsettled(lists, components), "jaccard-open")
    if not open_lists.isEmpty():
        links = _links(_across(open_lists, sets, percent), sets, percent)
        components = connected_components(stored(
            links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))), "jaccard-links"))

    named = profile.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scanned: bool = False) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest id.

    A null id comes last; among repeated ids the first row stays.  For ``scanned``
    see ``number_rows``.
    """
    rows = number_rows(docs, scanned)
    ids = F.col(f"doc.{id_col}")
    keys = F.struct(ids.isNull().alias("no_id"), ids.alias("id"), "row_id").alias("key")
    groups = similar_groups(rows.select(keys, F.col(f"doc.{text_col}").alias("text")), "key")
    return without_rows(rows, groups.where(F.col("doc_id.row_id") != F.col("component_id.row_id")).select("doc_id.row_id")).select("doc.*")
