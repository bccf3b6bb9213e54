"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

import os

import pytest

from streamtally.__main__ import jobs, main


def test_runs_a_job(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "word_totals")
    assert main(["run", "word_totals", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["word", "cnt"]
    assert main(["run", "no_such_job", os.path.join(data_root, "sf0.001"), out]) == 2


def test_streams_a_job_once(spark, data_root, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "socket_lines.parquet")).write.parquet(
        os.path.join(source, "part0"))
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    assert main(["stream", "socket_line_archive", os.path.join(source, "*"), out, chk, "--once"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(source, "part0")).count()


def test_streams_blocklist_totals_once(spark, data_root, scratch_dir):
    source, words = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "blocked")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "socket_lines.parquet")).write.parquet(source)
    spark.createDataFrame([("the",)], "word string").write.parquet(words)
    args = ["stream", "blocklist_counts", source, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk"), "--once"]
    with pytest.raises(SystemExit):
        main(args)
    assert main([*args, "--blocklist", words]) == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "out", "status")).count()
