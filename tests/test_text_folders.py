"""Text folders loaded into landing tables, and every whole job from text files to its output."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from tessera.plans import jobs
from tessera.sources.text_folders import load_text_folder, read_loaded


def _write(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(folder, f"{name}.txt"), "wb") as file:
            file.write(data)
    return str(folder)


def _lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [line for part in parts for line in open(part, encoding="utf-8").read().splitlines()]


def test_each_file_is_loaded_once(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "table")
    _write(folder, a="one\r\n\n two\t \rthrée".encode(), b=b"one\n", empty=b"")
    load_text_folder(spark, str(folder), table, "corpus_lines")
    first = read_loaded(spark, table, "corpus_lines").collect()
    expected = [("a.txt", 1, "one"), ("a.txt", 2, ""), ("a.txt", 3, " two\t "), ("a.txt", 4, "thrée"), ("b.txt", 1, "one")]
    assert sorted((os.path.basename(r.path), r.line_no, r.text) for r in first) == expected
    load_text_folder(spark, str(folder), table, "corpus_lines")
    assert sorted(read_loaded(spark, table, "corpus_lines").collect()) == sorted(first)
    _write(folder, c=b"new\n\n")
    os.utime(folder / "c.txt", (1_000_000, 1_000_000))  # a file may arrive long after it was written
    load_text_folder(spark, str(folder), table, "corpus_lines")
    rows = read_loaded(spark, table, "corpus_lines").collect()
    assert sorted(r.text for r in rows) == sorted([*(r.text for r in first), "new", ""])
    assert len({r.line_id for r in rows}) == len(rows)


def test_blocks_of_one_file_are_numbered_in_order(spark, tmp_path):
    folder = _write(tmp_path / "in", a="".join(f"{i}\n" for i in range(5000)).encode(), b=b"0\n1\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        load_text_folder(spark, folder, str(tmp_path / "table"), "link_lines")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = read_loaded(spark, str(tmp_path / "table"), "link_lines").collect()
    assert len(rows) == 5002 and all(r.line_no == int(r.line) + 1 for r in rows)


def test_missing_and_empty_folders(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_text_folder(spark, str(tmp_path / "missing"), str(tmp_path / "table"), "set_lines")
    assert not os.path.exists(tmp_path / "table")
    load_text_folder(spark, _write(tmp_path / "in"), str(tmp_path / "table"), "set_lines")
    assert read_loaded(spark, str(tmp_path / "table"), "set_lines").count() == 0


JOBS = {
    "word length": (jobs.word_length_job, b"Apple ant\nbee", (), ["a\t4.0", "b\t3.0"]),
    "top terms": (jobs.top_terms_job, b"ant bee ant\nant\ncow bee\n", (2,), ["ant\t2", "bee\t2"]),
    "reverse graph": (jobs.reverse_graph_job, b"9\t2\n10\t2\n9\t2\nx\n2\t9\n", (), ["2\t9,9,10", "9\t2"]),
    "shortest path": (jobs.shortest_path_job, b"e1 0 2 1.5\ne2 2 1 2\ne3 0 1 9\n", (0,), ["0\t0.0\t0", "1\t3.5\t0->2->1", "2\t1.5\t0->2"]),
    "presorted join": (jobs.presorted_similarity_join_job, b"3 a b c\n4 a b c d\n5 x\n", (0.6, 1), ["(3,4)\t0.75"]),
    "similarity join": (jobs.similarity_join_job, b"3 c b a\n4 a b c d\n5 x\n", (0.6, 1), ["(3,4)\t0.75"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_go_from_text_files_to_text_files(spark, tmp_path, name):
    job, data, arguments, expected = JOBS[name]
    job(spark, _write(tmp_path / "in", a=data), str(tmp_path / "out"), *arguments, text_files=True)
    assert _lines(tmp_path / "out") == expected


def test_merged_records(spark, tmp_path):
    data = b"7 a b c d\n3 b c d a e\n9 e a b c d f\n20 x y\n21 y x\n30 solo\n40\nbad line\n20 y x z\n"
    jobs.merged_records_job(spark, _write(tmp_path / "in", a=data), str(tmp_path / "out"), 0.8, text_files=True)
    read = lambda name: sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / name)).collect())
    # 7 and 9 are linked through 3 only; the last line for 20 replaces the first.
    assert read("out") == [(3, 3, ["a", "b", "c", "d", "e", "f"]), (20, 1, ["x", "y", "z"]), (21, 1, ["x", "y"]), (30, 1, ["solo"]), (40, 1, [])]
    assert read("out_members") == [(3, 3), (7, 3), (9, 3), (20, 20), (21, 21), (30, 30), (40, 40)]
    assert [r[-1] for r in read("out_rejects")] == ["number"]
