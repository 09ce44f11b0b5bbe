"""Record versions: the newest delivery wins, whatever the batches."""

from __future__ import annotations

import datetime

import pytest

from tessera.operators import records

T = datetime.datetime(2026, 3, 1)
SCHEMA = "rid long, tokens array<string>, n int, line_id long, landed_at timestamp, path string, line_no long"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


V1 = (1, ["a"], 1, 10, T, "/p/1", 1)
V2 = (1, [], 0, 11, T + datetime.timedelta(hours=1), "/p/2", 1)
V3 = (1, ["b"], 1, 12, T + datetime.timedelta(hours=1), "/p/2", 2)
W1 = (2, ["x", "y"], 2, 20, T, "/p/1", 2)


def test_newest_wins_with_ties_on_path_and_line(spark):
    got = [tuple(r) for r in records.current_records(rows(spark, [V3, V1, V2, W1])).orderBy("rid").collect()]
    assert got == [(1, ["b"], 1, 12), (2, ["x", "y"], 2, 20)]


def test_merging_batches_in_any_order(spark, tmp_path):
    a = records.merge_into(spark, str(tmp_path / "t1"), rows(spark, [V3, W1]))
    a = records.merge_into(spark, str(tmp_path / "t1"), rows(spark, [V1, V2, V1]))
    b = records.merge_into(spark, str(tmp_path / "t2"), rows(spark, [V1, V2, V3, W1]))
    key = ["rid", "tokens", "n", "line_id"]
    assert sorted(tuple(r) for r in a.select(*key).collect()) == sorted(tuple(r) for r in b.select(*key).collect())


def test_an_empty_later_version_replaces(spark):
    got = [tuple(r) for r in records.current_records(rows(spark, [V1, V2])).collect()]
    assert got == [(1, [], 0, 11)]


def test_versions_audit(spark):
    audit = records.record_versions(rows(spark, [V1, V2, V3, W1])).orderBy("rid").collect()
    assert [(r.rid, r.versions, r.current_line_id, r.changed) for r in audit] == [(1, 3, 12, True), (2, 1, 20, False)]
