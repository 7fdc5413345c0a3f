"""Round trips through the text export reader and the Parquet store."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyspark.sources.export import read_export_lines, read_export_text
from tallyspark.sources.store import read_store, write_store
from tests.conftest import data_root


def test_text_export_round_trip(spark, scratch_dir):
    path = os.path.join(data_root(), "sf0.001", "export_lines.parquet")
    lines = read_export_lines(spark, path).dropDuplicates(["file_name", "line_no"])
    rows = sorted(tuple(r) for r in lines.collect())
    # Write each file as text, one line per row in line order.
    files = {}
    for fn, no, line in rows:
        files.setdefault(fn, []).append(line)
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    for fn, body in files.items():
        with open(os.path.join(folder, fn), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = sorted(tuple(r) for r in read_export_text(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == rows


def test_text_lines_keep_their_numbers_when_splits_change(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "splits")
    os.makedirs(folder)
    expected = []
    for name, count in (("a.tsv", 3000), ("b.tsv", 1), ("c.tsv", 5000)):
        lines = [f"{name} line {i} " + "x" * (i % 40) for i in range(count)]
        expected += [(name, i, line) for i, line in enumerate(lines)]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        numbered = read_export_text(spark, folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        got = sorted(tuple(r) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_store_round_trip(spark, sf0001, scratch_dir):
    tables = read_store(spark, sf0001)
    write_store(tables, scratch_dir)
    again = read_store(spark, scratch_dir)
    for name, df in tables.frames().items():
        assert sorted(tuple(r) for r in df.collect()) == sorted(
            tuple(r) for r in again.frames()[name].collect()
        )
    write_store(again.__class__.from_frames(
        {n: spark.read.parquet(os.path.join(scratch_dir, f"{n}.parquet")) for n in tables.frames()}
    ), os.path.join(scratch_dir, "second"))


def test_empty_export_gives_empty_tables(spark):
    from tallyspark.operators.normalize import normalize_export
    from tallyspark.sources.export import EXPORT_SCHEMA, HEADER

    for rows in ([], [("e.tsv", 0, HEADER)]):
        built = normalize_export(spark.createDataFrame(rows, EXPORT_SCHEMA))
        assert all(df.count() == 0 for df in built.named().values())
        assert built.items.filter(F.col("Reason").isNotNull()).count() == 0


def test_text_reader_ends_lines_only_at_line_feeds(spark, scratch_dir):
    # Made-up file with a carriage return before one line feed and a lone one inside a line.
    folder = os.path.join(scratch_dir, "crlf")
    os.makedirs(folder)
    with open(os.path.join(folder, "e.tsv"), "w", encoding="utf-8", newline="") as out:
        out.write("Name\tAddress\r\nAna Silva\tOak\rSt\n")
    got = sorted(tuple(r) for r in read_export_text(spark, folder).collect())
    assert got == [("e.tsv", 0, "Name\tAddress\r"), ("e.tsv", 1, "Ana Silva\tOak\rSt")]
