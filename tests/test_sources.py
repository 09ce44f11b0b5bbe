"""Parsing landing lines into typed rows, with reasons for rejected lines."""

from __future__ import annotations

import datetime

from tessera.sources import landing

T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)
T1 = datetime.datetime(2026, 3, 1, 0, 10, 0)
SCHEMA = "line_id long, path string, line_no long, line string, written_at timestamp, landed_at timestamp"


def _table(spark, lines):
    rows = [(i + 1, "/landing/x/f", i + 1, line, T0, T1) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def test_edges_and_rejects(spark):
    lines = [
        "1\t2",
        "007\t7\tw=5",
        " 3 \t 4\r",
        "1 2",
        "12\t",
        "n12\t3",
        "99999999999999999999\t1",
        "# src\tdst",
        "",
        None,
        "-5\t+6",
    ]
    df = _table(spark, lines)
    edges = sorted((r.line_id, r.src, r.dst) for r in landing.read_edges(df).collect())
    assert edges == [(1, 1, 2), (2, 7, 7), (3, 3, 4), (11, -5, 6)]
    rejects = {r.line_id: r.reason for r in landing.link_line_rejects(df).collect()}
    assert rejects == {4: "fields", 5: "number", 6: "number", 7: "number", 8: "number", 9: "blank", 10: "null"}


def test_weighted_edges(spark):
    lines = [
        "e1 0 1 10.0",
        "  e2\t0\t2  1.200000e+01\r",
        "e3 0 3 12 extra",
        "e4 0 4",
        "e5 0 5 NaN",
        "e6 0 6 Infinity",
        "e7 0 7 n/a",
        "e8 x 7 1",
        "e9 0 8 -0.25",
        "e10 0 9 1e999",
    ]
    df = _table(spark, lines)
    got = sorted((r.line_id, r.edge_id, r.src, r.dst, r.weight) for r in landing.read_weighted_edges(df).collect())
    assert got == [
        (1, "e1", 0, 1, 10.0),
        (2, "e2", 0, 2, 12.0),
        (3, "e3", 0, 3, 12.0),
        (9, "e9", 0, 8, -0.25),
    ]
    reasons = {r.line_id: r.reason for r in landing.weighted_link_line_rejects(df).collect()}
    assert reasons == {4: "fields", 5: "number", 6: "number", 7: "number", 8: "number", 10: "number"}


def test_set_records(spark):
    lines = ["10  b a  b ", "11", "R12 a", "   ", None, "13 Acme ACME acme"]
    df = _table(spark, lines)
    got = {r.line_id: (r.rid, list(r.tokens), r.n) for r in landing.read_set_records(df).collect()}
    assert got == {1: (10, ["b", "a"], 2), 2: (11, [], 0), 6: (13, ["Acme", "ACME", "acme"], 3)}
    reasons = {r.line_id: r.reason for r in landing.set_line_rejects(df).collect()}
    assert reasons == {3: "number", 4: "blank", 5: "null"}


def test_repeated_deliveries_count_once(spark):
    df = _table(spark, ["1\t2", "3\t4"])
    doubled = df.unionByName(df)
    assert landing.read_edges(doubled).count() == 2


def test_read_lines_strips_one_cr(spark):
    schema = "line_id long, path string, line_no long, text string, written_at timestamp, landed_at timestamp"
    rows = [(1, "p", 1, "a b\r\r", T0, T1), (2, "p", 2, "  ", T0, T1), (3, "p", 3, None, T0, T1)]
    got = {r.line_id: r.text for r in landing.read_lines(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: "a b\r", 2: "  "}


def test_trailing_cr_is_not_part_of_a_number(spark):
    df = _table(spark, ["12\r a", "13 b\r"])
    got = {r.line_id: (r.rid, list(r.tokens)) for r in landing.read_set_records(df).collect()}
    assert got == {2: (13, ["b\r"])}
