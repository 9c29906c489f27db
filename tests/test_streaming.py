"""Streaming jobs: results across batches and restarts equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kcentric.operators.popularity import product_popularity, purchase_summary, top_products
from kcentric.operators.proximity import center_list, nearest_center
from kcentric.sources.feeds import quarantine_invoice_feed, quarantine_point_feed
from kcentric.streaming import feeds as sf
from kcentric.streaming import popularity as sp

SCHEMA = (
    "transaction_id string, product_id string, description string, quantity bigint, "
    "invoice_date string, unit_price string, customer_id bigint, country string, "
    "received_at timestamp"
)


def _line(tx, product, qty, customer, day, received):
    return (tx, product, "x", qty, f"{day} 10:00:00", "1.00", customer, "Italy", received)


def _ts(s):
    return dt.datetime.fromisoformat(s)


BATCHES = [
    [
        _line("1", "A", 2, 1, "2026-01-01", _ts("2026-01-01 11:00:00")),
        _line("1", "A", 1, 1, "2026-01-01", _ts("2026-01-01 11:00:00")),
        _line("2", "B", 1, None, "2026-01-01", _ts("2026-01-01 12:00:00")),
        _line("3", "B", -1, 2, "2026-01-01", _ts("2026-01-01 12:00:00")),
    ],
    [
        _line("4", "A", 1, 2, "2026-01-02", _ts("2026-01-02 11:00:00")),
        _line("5", "B", 3, 2, "2026-01-02", _ts("2026-01-02 11:00:00")),
        # arrives more than 48 hours after the end of its invoice day
        _line("6", "C", 3, 3, "2026-01-01", _ts("2026-01-05 00:00:01")),
    ],
    [
        _line("7", "A", 1, 1, "2026-01-03", _ts("2026-01-03 09:00:00")),
        _line("8", "C", 1, 4, "2026-01-03", _ts("2026-01-03 09:00:00")),
    ],
]


def _write(spark, folder, n, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part-{n}"))


def _as_dict(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_stream_popularity_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    work = os.path.join(scratch_dir, "work")
    _write(spark, source, 0, BATCHES[0])
    first = sp.stream_product_popularity(spark, source + "/*", work).collect()
    assert _as_dict(first, "product_id", "popularity") == {"A": 1}
    for n in (1, 2):
        _write(spark, source, n, BATCHES[n])
    got = sp.stream_product_popularity(spark, source + "/*", work).collect()
    again = sp.stream_product_popularity(spark, source + "/*", work).collect()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    want = product_popularity(everything).collect()
    assert _as_dict(got, "product_id", "popularity") == _as_dict(want, "product_id", "popularity")
    assert _as_dict(again, "product_id", "popularity") == _as_dict(want, "product_id", "popularity")


def test_stream_summary_and_top(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    for n, rows in enumerate(BATCHES):
        _write(spark, source, n, rows)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    summary = sp.stream_purchase_summary(spark, source + "/*", os.path.join(scratch_dir, "s")).collect()[0]
    want = purchase_summary(everything).collect()[0]
    assert (summary["num_rows"], summary["num_pairs"]) == (want["num_rows"], want["num_pairs"])
    top = sp.stream_top_products(spark, source + "/*", os.path.join(scratch_dir, "t"), 2).collect()
    want_top = top_products(everything, 2).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in want_top] == [(1, "A", 2), (2, "C", 2)]


def test_stream_daily_popularity_sets_late_lines_aside(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    for n, rows in enumerate(BATCHES):
        _write(spark, source, n, rows)
    work = os.path.join(scratch_dir, "w")
    got = sp.stream_daily_popularity(spark, source + "/*", work, 48.0).collect()
    assert sorted((r["day"], r["product_id"], r["popularity"]) for r in got) == [
        ("2026-01-01", "A", 1),
        ("2026-01-02", "A", 1),
        ("2026-01-02", "B", 1),
        ("2026-01-03", "A", 1),
        ("2026-01-03", "C", 1),
    ]
    late = spark.read.parquet(os.path.join(work, "late")).collect()
    assert [r["transaction_id"] for r in late] == ["6"]


FEED_SCHEMA = "file_name string, line_no bigint, value string, received_at timestamp"


def test_stream_quarantine_feed_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    t = _ts("2026-02-01 08:00:00")
    # Made-up feed lines for the test, one of them malformed.
    a = [("inbox/a.csv", 1, "T1,A,x,2,d,1.0,1,Italy", t), ("inbox/a.csv", 2, "bad", t)]
    b = [("inbox/b.csv", 1, "T2,B,x,1,d,1.0,,Italy", t), ("inbox/a.csv", 1, "T1,A,x,2,d,1.0,1,Italy", t)]
    spark.createDataFrame(a, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "p0"))
    work = os.path.join(scratch_dir, "q")
    sf.stream_quarantine_feed(spark, source + "/*", work)
    spark.createDataFrame(b, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "p1"))
    got = sf.stream_quarantine_feed(spark, source + "/*", work).collect()
    keys = sorted((r["file_name"], r["line_no"], r["reason"]) for r in got)
    assert keys == [("inbox/a.csv", 1, None), ("inbox/a.csv", 2, "arity"), ("inbox/b.csv", 1, None)]
    lines = spark.createDataFrame(a + b[:1], FEED_SCHEMA)
    want = quarantine_invoice_feed(lines).collect()
    assert sorted(r["reason"] or "" for r in want) == sorted(r["reason"] or "" for r in got)


def test_stream_nearest_center(spark, scratch_dir):
    source = os.path.join(scratch_dir, "points")
    t = _ts("2026-02-01 08:00:00")
    rows = [("drop/grid2d/b.txt", i + 1, v, t) for i, v in enumerate(["0,0", "9,1", "nan,1", "4,4"])]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "p0"))
    centers = center_list([(0, [0.0, 0.0]), (1, [10.0, 0.0]), (2, [0.0, 0.0])])
    got = sf.stream_nearest_center(spark, source + "/*", os.path.join(scratch_dir, "n"), {"grid2d": centers})
    got = got.orderBy("line_no").collect()
    parsed = quarantine_point_feed(spark.createDataFrame(rows, FEED_SCHEMA)).where(F.col("reason").isNull())
    want = nearest_center(parsed.withColumn("point_id", F.col("line_no")), centers).orderBy("point_id").collect()
    assert [(r["line_no"], r["center_idx"], r["dist"]) for r in got] == [
        (r["point_id"], r["center_idx"], r["dist"]) for r in want
    ]
    assert [r["center_idx"] for r in got] == [0, 1, 0]


def test_stream_kcenter_outliers_bounded_and_whole(spark, scratch_dir):
    from kcentric.streaming import kcenter as sk

    source = os.path.join(scratch_dir, "pts")
    t = _ts("2026-02-01 08:00:00")
    corners = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
    rows = []
    for f in range(3):
        lines = []
        for i in range(40):
            cx, cy = corners[i % 3]
            lines.append(f"{cx + (i * 7 % 5) * 0.1},{cy + (i * 3 % 4) * 0.1}")
        # one far-away outlier, one malformed line and one other dataset per file
        lines += ["5000,5000", "1,x"]
        frame = [(f"drop/grid2d/f{f}.txt", n + 1, v, t) for n, v in enumerate(lines)]
        frame.append((f"drop/other/f{f}.txt", 1, "1,2,3", t))
        rows.append(frame)
    work = os.path.join(scratch_dir, "skc")
    spark.createDataFrame(rows[0], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "p0"))
    sk.stream_kcenter_outliers(spark, source + "/*", work, "grid2d", 3, 3, 2, merge_factor=1)
    for n in (1, 2):
        spark.createDataFrame(rows[n], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"p{n}"))
        # a file delivered again is seen once
        spark.createDataFrame(rows[0], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"r{n}"))
        result = sk.stream_kcenter_outliers(spark, source + "/*", work, "grid2d", 3, 3, 2, merge_factor=1)
    assert result.timings["points_seen"] == 3 * 41
    assert result.coreset_rows <= 2 * (3 + 3 + 1)
    # a restart with nothing new changes nothing
    again = sk.stream_kcenter_outliers(spark, source + "/*", work, "grid2d", 3, 3, 2, merge_factor=1)
    assert again.timings["points_seen"] == 3 * 41
    assert sorted(r["point_id"] for r in again.centers.collect()) == sorted(
        r["point_id"] for r in result.centers.collect()
    )
    got = sorted(tuple(round(c) for c in r["coords"]) for r in result.centers.collect())
    assert [(round(x / 100) * 100, round(y / 100) * 100) for x, y in got] == sorted(
        (int(x), int(y)) for x, y in corners
    )


def _feed(spark, folder, name, rows):
    schema = "file_name string, line_no bigint, value string, received_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_feed_lines_are_kept_once_however_far_apart_they_arrive(spark, scratch_dir):
    source, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    value = "1,A,x,1,2026-01-01 10:00:00,1.00,7,Italy"  # made up for the test
    _feed(spark, source, "new", [("b.csv", 0, value, _ts("2026-03-01 00:00:00"))])
    sf.stream_quarantine_feed(spark, source + "/*", work)
    # a file older than the newest one seen, then both again weeks later
    _feed(spark, source, "old", [("a.csv", n, value, _ts("2026-01-01 00:00:00")) for n in (0, 1)])
    sf.stream_quarantine_feed(spark, source + "/*", work)
    again = [("a.csv", 0), ("a.csv", 1), ("a.csv", 2), ("b.csv", 0)]
    _feed(spark, source, "again", [(f, n, value, _ts("2026-03-21 00:00:00")) for f, n in again])
    got = sf.stream_quarantine_feed(spark, source + "/*", work).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in got) == again


def test_daily_popularity_counts_an_earlier_day_after_a_later_one(spark, scratch_dir):
    source, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    _write(spark, source, 0, [_line("1", "A", 1, 1, "2026-02-01", _ts("2026-02-01 11:00:00"))])
    sp.stream_daily_popularity(spark, source + "/*", work)
    early = [_line("2", "A", 1, c, "2026-01-01", _ts("2026-01-01 11:00:00")) for c in (1, 2, 2)]
    _write(spark, source, 1, early)
    got = sp.stream_daily_popularity(spark, source + "/*", work).collect()
    assert {(r["day"], r["popularity"]) for r in got} == {("2026-02-01", 1), ("2026-01-01", 2)}
