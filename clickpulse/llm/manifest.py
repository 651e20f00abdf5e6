"""A hash tree over a dataset, with a proof for every document."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

FANOUT = 16


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return digest(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(F.concat(step["before"], below, step["after"])))


def path_digest(path: Column | str) -> Column:
    """The digest of all siblings on a path, from the leaf up, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def _ranked(rows: DataFrame) -> tuple[DataFrame, int]:
    """Number the rows of each group from 0 in order of ``id``; also the size of the largest group.

    ``low`` and ``high`` bound the interval that a node covers, here one leaf.
    Rows are sorted over the whole cluster, so a large group lies in many
    partitions; each partition's part of it is shifted by the parts before.
    """
    rows = stored(rows, "manifest-leaves")
    placed = stored(
        rows.repartitionByRange("group", "id", "node").sortWithinPartitions("group", "id", "node")
        .withColumn("place", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("place", 33))
    before, whole = Window.partitionBy("group").orderBy("part"), Window.partitionBy("group")
    parts = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    parts = stored(parts.select(
        "group", "part", (F.sum("size").over(before) - F.col("size") - F.col("first")).alias("shift"),
        F.sum("size").over(whole).alias("leaves")), "manifest-parts")
    low = F.col("place") + F.col("shift")
    leaves = placed.join(parts, ["group", "part"]).select("group", "leaves", low.alias("low"), (low + 1).alias("high"), "node", "kept")
    return leaves, parts.agg(F.max("leaves")).first()[0] or 0


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that cover ``width`` leaves each, with the nodes that they contain as ``children``."""
    fields = [c for c in ("low", "high", "node", "kept") if c in nodes.columns]
    return (
        nodes.groupBy("group", "leaves", (F.floor(F.col("low") / width) * width).alias("bucket"))
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("children"))
        .select("group", "leaves", F.col("bucket").alias("low"), F.array_max("children.high").alias("high"),
                digest(F.array_join("children.node", "")).alias("node"), "children")
    )


def _children(parents: DataFrame) -> DataFrame:
    """Every child with its path: what its parent covers beside it are its siblings, then comes the parent's path."""
    def siblings(outside):
        return F.array_join(F.transform(F.filter("children", outside), lambda other: other["node"]), "")

    step = F.struct(siblings(lambda other: other["high"] <= F.col("child.low")).alias("before"),
                    siblings(lambda other: other["low"] >= F.col("child.high")).alias("after"))
    return parents.select("*", F.explode("children").alias("child")).select(
        "group", "child.*", F.concat(F.array(step), "path").alias("path"), "top", "root")


def _paths(rows: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Build a tree over each group and lead every leaf to the root: ``kept, node, path, top, root``.

    ``rows`` has ``group``, ``id`` (the order), ``node`` (the digest) and
    ``kept``.  ``above`` gets the top of each group (``group, level, top``) and
    adds the ``path`` from there to the ``root``.  Paths are handed down level by
    level, from a parent to the few nodes it contains, so no join meets a whole
    group under one key.
    """
    leaves, most = _ranked(rows)
    levels, width = [leaves], 1
    while width < most:
        width *= FANOUT
        levels.append(stored(_parents(levels[-1].where(F.col("leaves") > width // FANOUT), width), "manifest-nodes"))
    tops = reduce(DataFrame.unionByName, (
        nodes.where("low = 0 and high = leaves").select("group", F.lit(level).alias("level"), F.col("node").alias("top"))
        for level, nodes in enumerate(levels)))
    tops = stored(above(tops), "manifest-tops")

    ends = lambda level: tops.where(F.col("level") == level).select("group", F.lit(0).cast("long").alias("low"), "path", "top", "root")
    found = leaves.where("leaves = 1").join(ends(0), ["group", "low"]).select("kept", "node", "path", "top", "root")
    handed = None
    for level in range(len(levels) - 1, 0, -1):
        paths = ends(level) if handed is None else ends(level).unionByName(handed.select("group", "low", "path", "top", "root"))
        handed = _children(levels[level].join(paths, ["group", "low"]))
    return found if handed is None else found.unionByName(handed.select("kept", "node", "path", "top", "root"))


def document_paths(docs: DataFrame, leaf: Column, keep: list[Column], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Each document's way to the root of a hash tree over the dataset.

    ``leaf`` is a document's digest.  The documents of a source, in order of
    their ids, are leaves; ``FANOUT`` neighbours at a time join to a parent, whose
    digest is that of theirs one after another, until one node is left.  The
    sources' last nodes, in order of the sources, join to the root likewise.

    Returns the columns ``keep`` with ``leaf, path, subroot, root``.  ``path`` has
    the digests of the siblings before and after the node at each level; with it
    ``folded`` computes the root again from the leaf alone, so a document can be
    checked without the others.  Nodes are labelled with the interval of leaves
    they cover: intervals that contain one another are ancestors, and what a
    parent's interval has beside a child's are its siblings.

    A null source is a source of its own and comes first, as do null ids; rows
    with a repeated id are leaves of their own, in order of their digests.  An
    empty table gives no rows.
    """
    source = F.col(group_col).cast("string")
    rows = docs.select(F.coalesce(F.concat(F.lit("+"), source), F.lit("")).alias("group"), F.col(id_col).alias("id"),
                       leaf.alias("node"), F.struct(*keep).alias("kept"))
    no_path = F.array().cast("array<struct<before:string,after:string>>")

    def over_sources(tops: DataFrame) -> DataFrame:
        return _paths(
            tops.select(F.lit("").alias("group"), F.col("group").alias("id"), F.col("top").alias("node"), F.struct("*").alias("kept")),
            lambda last: last.select("*", no_path.alias("path"), F.col("top").alias("root")),
        ).select("kept.*", "path", "root")

    return _paths(rows, over_sources).select("kept.*", F.col("node").alias("leaf"), "path", F.col("top").alias("subroot"), "root")
