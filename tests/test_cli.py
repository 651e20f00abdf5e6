"""The command line runs a batch job and a streaming replay and prints their results."""

import contextlib
import io
import os

from clickpulse.__main__ import main


def test_batch_job_prints_result(spark, sf001, scratch_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["top-categories", "--data", sf001, "--rows", "3", "--checkpoint-dir", os.path.join(scratch_dir, "cp")])
    text = out.getvalue()
    assert "category_id" in text and "click_count" in text


def test_streaming_job_resumes_from_state(spark, sf001, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    for _ in range(2):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            main(["ad-geo-daily-counts", "--data", sf001, "--state", state, "--rows", "2"])
        assert "click_count" in out.getvalue()
    assert os.path.isdir(os.path.join(state, "checkpoints", "geo_counts", "commits"))
