"""Text layouts written by the sinks and the whole jobs, byte for byte."""

from __future__ import annotations

import datetime
import glob
import os

from tessera.plans import jobs
from tessera.sources import text_files

T0 = datetime.datetime(2026, 3, 1, 0, 0)


def lines_of(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.append(fh.read().splitlines())
    return out


def test_paths_layout(spark, tmp_path):
    df = spark.createDataFrame(
        [(10, 9.0, [0, 4, 3, 10]), (0, 0.0, [0]), (2, 1.0e7, [0, 2])], "node long, dist double, path array<bigint>"
    )
    text_files.write_results(df, str(tmp_path / "out"), "paths")
    flat = [line for part in lines_of(str(tmp_path / "out")) for line in part]
    assert flat == ["0\t0.0\t0", "2\t1.0E7\t0->2", "10\t9.0\t0->4->3->10"]


def test_sorted_shards(spark, tmp_path):
    pairs = spark.createDataFrame(
        [(3, 10, 1.0), (1, 2, 0.5), (3, 4, 0.6), (4, 10, 0.6), (1, 7, 0.75)], "rid1 long, rid2 long, sim double"
    )
    text_files.write_sorted_shards(pairs, str(tmp_path / "pairs"), 2)
    parts = [p for p in lines_of(str(tmp_path / "pairs")) if p]
    assert len(parts) <= 2
    seen = {}
    for part in parts:
        keys = [tuple(int(x) for x in line.split("\t")[0].strip("()").split(",")) for line in part]
        assert keys == sorted(keys)
        for k in keys:
            seen.setdefault(k[0], set()).add(id(part))
    assert all(len(files) == 1 for files in seen.values())
    assert sorted(line for p in parts for line in p) == sorted(
        ["(1,2)\t0.5", "(1,7)\t0.75", "(3,10)\t1.0", "(3,4)\t0.6", "(4,10)\t0.6"]
    )


def test_word_length_job_end_to_end(spark, tmp_path):
    schema = "line_id long, path string, line_no long, text string, written_at timestamp, landed_at timestamp"
    rows = [(1, "f", 1, "Apple ant", T0, T0), (1, "f", 1, "Apple ant", T0, T0), (2, "f", 2, "bee", T0, T0)]
    src = str(tmp_path / "corpus.parquet")
    spark.createDataFrame(rows, schema).write.parquet(src)
    jobs.word_length_job(spark, src, str(tmp_path / "avg"))
    flat = [line for part in lines_of(str(tmp_path / "avg")) for line in part]
    assert flat == ["a\t4.0", "b\t3.0"]


def test_missing_input_fails(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        jobs.word_length_job(spark, str(tmp_path / "absent.parquet"), str(tmp_path / "avg"))
    assert not os.path.exists(tmp_path / "avg")


def test_shortest_path_job_resumes(spark, tmp_path):
    schema = "line_id long, path string, line_no long, line string, written_at timestamp, landed_at timestamp"
    lines = ["a 0 1 2", "b 1 2 2", "c 0 2 5", "d 2 3 0.5"]
    rows = [(i + 1, "f", i + 1, line, T0, T0) for i, line in enumerate(lines)]
    src = str(tmp_path / "weighted.parquet")
    spark.createDataFrame(rows, schema).write.parquet(src)
    jobs.shortest_path_job(spark, src, str(tmp_path / "once"), state_dir=str(tmp_path / "state"))
    flat = [line for part in lines_of(str(tmp_path / "once")) for line in part]
    assert flat == ["0\t0.0\t0", "1\t2.0\t0->1", "2\t4.0\t0->1->2", "3\t4.5\t0->1->2->3"]
    # Running again over the same state folder resumes from the finished run.
    jobs.shortest_path_job(spark, src, str(tmp_path / "again"), state_dir=str(tmp_path / "state"))
    assert [line for part in lines_of(str(tmp_path / "again")) for line in part] == flat
