"""State read through snapshots equals folding every earlier micro-batch."""

import os

import pytest
from pyspark.sql import types as T

from clickpulse.streaming import state
from tests.compare import normalise

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


@pytest.mark.parametrize("every", [1, 2, 3])
@pytest.mark.parametrize(
    "fold_name", ["sum", "max", "newest"]
)
def test_snapshots_do_not_change_state(spark, scratch_dir, every, fold_name):
    folds = {
        "sum": state.fold_sum(["k"], ["v"]),
        "max": state.fold_max(["k"], ["v"]),
        "newest": state.fold_newest(["k"]),
    }
    with_snapshots = state.StateTable(os.path.join(scratch_dir, "a"), SCHEMA, folds[fold_name], snapshot_every=every)
    plain = state.StateTable(os.path.join(scratch_dir, "b"), SCHEMA, folds[fold_name], snapshot_every=0)
    batches = [[("x", 1), ("y", 2)], [], [("x", 3)], [("z", 1), ("y", 5)], [("x", 2)], [("y", 1)]]
    for batch_id, rows in enumerate(batches):
        for table in (with_snapshots, plain):
            table.write(spark.createDataFrame(rows, SCHEMA), batch_id)
            # A replayed micro-batch rewrites the same rows.
            table.write(spark.createDataFrame(rows, SCHEMA), batch_id)
            table.maybe_snapshot(spark, batch_id)
    for before in [None, *range(len(batches) + 1)]:
        got = with_snapshots.state(spark, before).select("k", "v")
        want = plain.state(spark, before).select("k", "v")
        assert normalise(got.collect()) == normalise(want.collect())


def test_running_jobs_list_only_the_newest_folders(spark, scratch_dir):
    """A step reads its newest snapshot and the span after it, not the spans before."""
    table = state.StateTable(os.path.join(scratch_dir, "c"), SCHEMA, state.fold_sum(["k"], ["v"]))
    for batch_id in (0, 99, 100, 101, 199, 200, 201):
        table.write(spark.createDataFrame([("x", 1)], SCHEMA), batch_id)
        table.maybe_snapshot(spark, batch_id)
    read = table.state(spark, before=202)
    folders = {part for f in read.inputFiles() for part in f.split("/") if "=" in part}
    assert {"upto=200", "span=2"} <= folders
    assert not folders & {"upto=100", "span=0", "span=1"}
    assert [tuple(r) for r in read.select("k", "v").collect()] == [("x", 7)]
    assert [tuple(r) for r in table.state(spark, before=200).select("k", "v").collect()] == [("x", 5)]
    assert [tuple(r) for r in table.state(spark).select("k", "v").collect()] == [("x", 7)]
