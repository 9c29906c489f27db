"""Text readers, quarantine, line numbering and restartable ingestion."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kcentric.plans.feeds import popularity_report
from kcentric.sources import feeds as fd
from kcentric.sources import ingest

# Made-up invoice lines for the tests.
SMALL = [
    "T1,A,alpha,2,d1,1.0,1,Italy",
    "T2,A,alpha,5,d1,1.0,1,Italy",
    "T3,A,alpha,1,d1,1.0,2,Italy",
    "T4,A,alpha,1,d1,1.0,3,France",
    "T5,B,beta,1,d1,1.0,1,Italy",
    "T6,B,beta,1,d1,1.0,01,France",
    "T7,B,beta,4,d1,1.0,2,France",
    "T8,C,gamma,-1,d1,1.0,4,Italy",
    "T9,C,gamma,0,d1,1.0,,Italy",
    "T10,D,delta,3,d1,1.0,4,Italy",
    "T11,D,delta,3,d1,1.0,5,italy",
]


def lines_frame(spark, values, file_name="inbox/a.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


@pytest.mark.parametrize(
    "country,pairs,ranking",
    [
        ("all", 7, [("A", 3), ("B", 2), ("D", 2)]),
        ("Italy", 4, [("A", 2), ("B", 1), ("D", 1)]),
        ("France", 3, [("B", 2), ("A", 1)]),
        ("Spain", 0, []),
    ],
)
def test_popularity_report_small(spark, country, pairs, ranking):
    rows = popularity_report(lines_frame(spark, SMALL), country, 0).collect()
    assert [(r["product_id"], r["popularity"]) for r in rows] == ranking
    assert [r["rank"] for r in rows] == list(range(1, len(ranking) + 1))
    assert all(r["num_rows"] == 11 and r["num_pairs"] == pairs for r in rows)


@pytest.mark.parametrize("h,expected", [(2, ["A", "B"]), (0, ["A", "B", "D"]), (99, ["A", "B", "D"])])
def test_popularity_report_cut(spark, h, expected):
    rows = popularity_report(lines_frame(spark, SMALL), "all", h).collect()
    assert [r["product_id"] for r in rows] == expected


# Deliberately malformed lines, made up for the tests.
BROKEN = [
    "T1,A,alpha,2,d1,1.0,1",
    "T1,A,alpha,2,d1,1.0,1,Italy,extra",
    "",
    "invoice,code,item_text,qty,when,price,buyer,country",
    'T1,A,"alpha, large",2,d1,1.0,1,Italy',
    "T1,A,alpha,5.0,d1,1.0,1,Italy",
    "T1,A,alpha,2,d1,1.0,,Italy",
]


@pytest.mark.parametrize("bad", BROKEN)
def test_popularity_report_fails_on_malformed_line(spark, bad):
    with pytest.raises(PySparkException):
        popularity_report(lines_frame(spark, SMALL + [bad]), "all", 0).collect()


def test_read_transactions_fields(spark):
    rows = fd.read_transactions(lines_frame(spark, SMALL)).orderBy("line_no").collect()
    assert rows[5]["customer_id"] == 1
    assert rows[8]["customer_id"] is None
    assert rows[7]["quantity"] == -1
    assert rows[10]["country"] == "italy"


def test_quarantine_reasons(spark):
    values = ["", "a,b", "T,A,x,5.0,d,p,1,C", "T,A,x,5,d,p,x1,C", "T,A,x,5,d,p,,C", "T,A,x,+5,d,p,012,C\r"]
    rows = fd.quarantine_invoice_feed(lines_frame(spark, values)).orderBy("line_no").collect()
    assert [r["reason"] for r in rows] == ["blank", "arity", "quantity", "customer", None, None]
    assert rows[4]["customer_id"] is None
    assert rows[5]["quantity"] == 5 and rows[5]["customer_id"] == 12
    assert rows[5]["country"] == "C\r"


def test_read_points_good(spark):
    values = ["1.5,2", " -3 , 4e2", "0,0.25"]
    rows = fd.read_points(lines_frame(spark, values, "drop/grid2d/b.txt")).orderBy("point_id").collect()
    assert [(r["point_id"], r["coords"]) for r in rows] == [
        (0, [1.5, 2.0]),
        (1, [-3.0, 400.0]),
        (2, [0.0, 0.25]),
    ]


# Deliberately unusable point lines, made up for the tests.
@pytest.mark.parametrize("bad", ["nan,1", "inf,1", "-inf,1", "Infinity,1", "1_000.5,1", ",1", "", "x1,x2", "1,2,3", "1e400,1"])
def test_read_points_fails(spark, bad):
    with pytest.raises(PySparkException):
        fd.read_points(lines_frame(spark, ["1,2", bad, "3,4"], "drop/grid2d/b.txt")).collect()


def test_point_quarantine_reasons(spark):
    values = ["", "nan,1", "1,2,3", "1, 2", "x1,x2"]
    rows = fd.quarantine_point_feed(lines_frame(spark, values, "drop/grid2d/b.txt")).orderBy("line_no").collect()
    assert [r["reason"] for r in rows] == ["blank", "number", "dimension", None, "number"]
    assert rows[3]["dataset"] == "grid2d" and rows[3]["coords"] == [1.0, 2.0]


def test_text_lines_numbers_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.txt")
    with open(path, "w", newline="") as f:
        for i in range(3000):
            f.write(f"line {i},x\r\n" if i % 2 else f"line {i},y\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = fd.text_lines(spark, path)
        assert got.rdd.getNumPartitions() >= 1
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_no = {r["line_no"]: r["value"] for r in rows}
    assert len(rows) == 3000 and sorted(by_no) == list(range(1, 3001))
    assert by_no[1] == "line 0,y" and by_no[2] == "line 1,x\r" and by_no[3000] == "line 2999,x\r"


def _feed(spark, files):
    rows = []
    for n, (name, values) in enumerate(files):
        for i, v in enumerate(values):
            rows.append((name, i + 1, v, f"2026-01-0{n + 1} 10:00:00"))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string, t string").select(
        "file_name", "line_no", "value", F.to_timestamp("t").alias("received_at")
    )


def test_ingest_invoice_feed_restart(spark, scratch_dir):
    files = [("inbox/a.csv", SMALL[:5]), ("inbox/b.csv", SMALL[5:] + ["bad"]), ("inbox/c.csv", SMALL[:2])]
    target = os.path.join(scratch_dir, "ingest")
    first = _feed(spark, files[:2])
    ingest.ingest_invoice_feed(spark, first, target)
    full = _feed(spark, files)
    ingest.ingest_invoice_feed(spark, full, target)
    out = ingest.ingest_invoice_feed(spark, full, target).collect()
    keys = sorted((r["file_name"], r["line_no"]) for r in out)
    assert len(keys) == len(set(keys)) == 5 + 6 + 2
    bad = ingest.quarantined_lines(spark, target).collect()
    assert [(r["file_name"], r["reason"]) for r in bad] == [("inbox/b.csv", "arity")]


def test_ingest_point_feed_ids_in_arrival_order(spark, scratch_dir):
    files = [
        ("drop/grid2d/b1.txt", ["1,1", "nan,2", "2,2"]),
        ("drop/collider7d/b2.txt", ["1,2,3,4,5,6,7"]),
        ("drop/grid2d/b3.txt", ["3,3"]),
    ]
    target = os.path.join(scratch_dir, "points")
    ingest.ingest_point_feed(spark, _feed(spark, files[:1]), target, chunk_files=1)
    out = ingest.ingest_point_feed(spark, _feed(spark, files), target, chunk_files=1).collect()
    got = sorted((r["dataset"], r["point_id"], r["file_name"], r["line_no"]) for r in out)
    assert got == [
        ("collider7d", 0, "drop/collider7d/b2.txt", 1),
        ("grid2d", 0, "drop/grid2d/b1.txt", 1),
        ("grid2d", 1, "drop/grid2d/b1.txt", 3),
        ("grid2d", 2, "drop/grid2d/b3.txt", 1),
    ]


def test_ingest_point_feed_numbers_by_line_arrival(spark, scratch_dir):
    rows = [
        ("drop/grid2d/a.txt", 1, "1,1", "2026-01-01 10:00:00"),
        # line 2 of a.txt came later than b.txt, and was delivered twice
        ("drop/grid2d/a.txt", 2, "2,2", "2026-01-03 10:00:00"),
        ("drop/grid2d/a.txt", 2, "2,2", "2026-01-04 10:00:00"),
        ("drop/grid2d/b.txt", 1, "3,3", "2026-01-02 10:00:00"),
    ]
    feed = spark.createDataFrame(rows, "file_name string, line_no bigint, value string, t string").select(
        "file_name", "line_no", "value", F.to_timestamp("t").alias("received_at")
    )
    out = ingest.ingest_point_feed(spark, feed, os.path.join(scratch_dir, "p")).collect()
    got = sorted((r["point_id"], r["file_name"], r["line_no"]) for r in out)
    assert got == [(0, "drop/grid2d/a.txt", 1), (1, "drop/grid2d/b.txt", 1), (2, "drop/grid2d/a.txt", 2)]


@pytest.mark.parametrize("kind", ["invoice", "point"])
def test_ingest_survives_a_stop_during_a_write(spark, scratch_dir, kind):
    """Lines written before a stop, but never logged, are loaded again, once."""
    if kind == "invoice":
        load, rows = ingest.ingest_invoice_feed, ingest._invoice_rows
        files = [("inbox/a.csv", SMALL[:5]), ("inbox/b.csv", SMALL[5:])]
    else:
        load, rows = ingest.ingest_point_feed, lambda chunk: ingest._point_rows(chunk, {})
        files = [("drop/grid2d/a.txt", ["1,1", "2,2", "3,3"]), ("drop/grid2d/b.txt", ["4,4", "5,5"])]
    want = sorted((name, i + 1) for name, values in files for i in range(len(values)))
    target = os.path.join(scratch_dir, "stopped")
    for part, seen in ((files[0][0], files[:1]), (files[1][0], files)):
        begun = rows(_feed(spark, files).where((F.col("file_name") == part) & (F.col("line_no") <= 2)))
        begun = begun.withColumn("chunk", F.lit("stopped-" + os.path.basename(part)))
        begun.write.mode("append").partitionBy("chunk", "kind").parquet(os.path.join(target, "lines"))
        out = load(spark, _feed(spark, seen), target).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in out) == want
