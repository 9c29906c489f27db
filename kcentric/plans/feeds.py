"""Feed jobs: strict text readers, quarantine, ingestion and the whole
popularity job over one invoice file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.functions.text import is_integer_text
from kcentric.operators import popularity as pop
from kcentric.session import new_work_dir
from kcentric.sources import feeds as fd
from kcentric.sources import ingest
from kcentric.sources.tables import invoice_feed, point_feed, read_table


def readable_invoice_files(feed: DataFrame) -> list[str]:
    """Files whose every line has 8 fields and an integer quantity, by name.

    One row per file reaches the driver.
    """
    f = F.split(F.col("value"), ",", -1)
    bad = ~((F.size(f) == 8) & is_integer_text(F.get(f, 3)))
    rows = (
        feed.groupBy("file_name")
        .agg(F.max(bad.cast("int")).alias("bad"))
        .where(F.col("bad") == 0)
        .orderBy("file_name")
        .collect()
    )
    return [r["file_name"] for r in rows]


def read_transactions_job(
    spark: SparkSession, tables_dir: str, files: list[str] | None = None
) -> DataFrame:
    """Typed transaction fields of a set of invoice files; by default every
    file of the feed that parses, so the strict reader does not fail."""
    feed = invoice_feed(spark, tables_dir)
    chosen = files if files is not None else readable_invoice_files(feed)
    return fd.read_transactions(feed, chosen)


def readable_point_files(feed: DataFrame) -> list[str]:
    """Point files with no unusable line and one field count, by name."""
    q = fd.quarantine_point_feed(feed)
    fields = F.size(F.split(F.col("value"), ",", -1))
    sizes = feed.groupBy("file_name").agg(F.min(fields).alias("lo"), F.max(fields).alias("hi"))
    bad = q.groupBy("file_name").agg(F.max(F.col("reason").isNotNull().cast("int")).alias("bad"))
    rows = (
        bad.join(sizes, "file_name")
        .where((F.col("bad") == 0) & (F.col("lo") == F.col("hi")))
        .orderBy("file_name")
        .collect()
    )
    return [r["file_name"] for r in rows]


def read_points_job(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Numbered coordinate vectors of one point file; by default the first
    file (by name) that parses."""
    feed = point_feed(spark, tables_dir)
    if file_name is None:
        files = readable_point_files(feed)
        if not files:
            raise ValueError("no point file parses")
        file_name = files[0]
    return fd.read_points(feed, file_name)


def quarantine_invoice_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice feed line with its reason; the good lines are written to a
    typed table and the bad ones, with raw text, to a quarantine table."""
    feed = invoice_feed(spark, tables_dir)
    target = new_work_dir(spark, "invoice-quarantine")
    checked = fd.quarantine_invoice_feed(feed).join(
        feed.select("file_name", "line_no", "value"), ["file_name", "line_no"]
    )
    checked = checked.withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("bad"))
    ).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    checked.write.partitionBy("kind").parquet(os.path.join(target, "lines"))
    stored = spark.read.parquet(os.path.join(target, "lines"))
    return stored.select(
        "file_name",
        "line_no",
        "reason",
        "transaction_id",
        "product_id",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    )


def quarantine_point_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point feed line with its dataset and reason; valid points and bad
    lines are written to separate tables."""
    feed = point_feed(spark, tables_dir)
    target = new_work_dir(spark, "point-quarantine")
    checked = fd.quarantine_point_feed(feed).join(
        feed.select("file_name", "line_no", "value"), ["file_name", "line_no"]
    )
    checked = checked.withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("bad"))
    ).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    checked.write.partitionBy("kind").parquet(os.path.join(target, "lines"))
    stored = spark.read.parquet(os.path.join(target, "lines"))
    return stored.select("file_name", "line_no", "dataset", "reason", "coords")


def ingest_invoice_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every invoice feed file once into a typed table; a second run over
    the same feed (a restart) adds nothing."""
    target = new_work_dir(spark, "invoice-ingest")
    feed = invoice_feed(spark, tables_dir)
    ingest.ingest_invoice_feed(spark, feed, target)
    return ingest.ingest_invoice_feed(spark, feed, target)


def ingest_point_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every valid point feed line once, ids in arrival order; a second
    run over the same feed adds nothing."""
    target = new_work_dir(spark, "point-ingest")
    feed = read_table(spark, tables_dir, "point_feed")
    ingest.ingest_point_feed(spark, feed, target)
    return ingest.ingest_point_feed(spark, feed, target)


def popularity_report(lines: DataFrame, country: str = pop.ALL, h: int = 0) -> DataFrame:
    """The whole popularity job over invoice text lines of one file.

    Every line must have 8 fields and an integer quantity, and every kept
    line an integer customer; otherwise the job fails. Rows: the ``h`` most
    popular products (all if ``h`` is 0) with ``rank``, and on every row the
    line count before filtering and the distinct pair count after it.
    """
    if h is None or h < 0:
        raise ValueError("h must be >= 0")
    parsed = fd.read_transactions(lines)
    keep = F.col("quantity") > 0
    if country != pop.ALL:
        keep = keep & (F.col("country") == F.lit(country))
    raw_customer = F.get(F.split(F.col("value"), ",", -1), 6)
    guard = F.when(~keep | is_integer_text(raw_customer), F.lit(True)).otherwise(
        F.raise_error(F.lit("a kept line has no integer customer"))
    )
    kept = (
        parsed.join(lines.select("file_name", "line_no", "value"), ["file_name", "line_no"])
        .where(keep)
        .where(guard)
    )
    pairs = kept.select("product_id", "customer_id").distinct()
    popularity = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    num_rows = lines.count()
    num_pairs = pairs.count()
    order = pop.popularity_order()
    ranked = popularity.orderBy(*order)
    if h > 0:
        ranked = ranked.limit(h)
    out = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.select(
        "rank",
        "product_id",
        F.col("popularity").cast("long"),
        F.lit(num_rows).cast("long").alias("num_rows"),
        F.lit(num_pairs).cast("long").alias("num_pairs"),
    ).orderBy("rank")


def product_popularity_report_job(
    spark: SparkSession,
    tables_dir: str,
    file_name: str | None = None,
    country: str = pop.ALL,
    h: int = 10,
) -> DataFrame:
    """Popularity job over one invoice file; by default the first file (by
    name) whose lines all parse and whose kept lines all have a customer."""
    feed = invoice_feed(spark, tables_dir)
    if file_name is None:
        file_name = _first_reportable_file(feed, country)
    return popularity_report(feed.where(F.col("file_name") == F.lit(file_name)), country, h)


def _first_reportable_file(feed: DataFrame, country: str) -> str:
    f = F.split(F.col("value"), ",", -1)
    parses = (F.size(f) == 8) & is_integer_text(F.get(f, 3))
    qty = F.get(f, 3).try_cast("bigint")
    kept = F.coalesce(qty > 0, F.lit(False))
    if country != pop.ALL:
        kept = kept & F.coalesce(F.get(f, 7) == F.lit(country), F.lit(False))
    ok = parses & (~kept | is_integer_text(F.get(f, 6)))
    rows = (
        feed.groupBy("file_name")
        .agg(F.min(ok.cast("int")).alias("ok"))
        .where(F.col("ok") == 1)
        .orderBy("file_name")
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError("no invoice file passes validation")
    return rows[0]["file_name"]


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters.

_INTEGER = "[+-]?[0-9]+"

QUARANTINE_INVOICE_FEED_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, line_no, value FROM invoice_feed),
s AS (SELECT *, string_split(value, ',') AS parts FROM f),
r AS (
  SELECT *,
    CASE
      WHEN value = '' THEN 'blank'
      WHEN len(parts) <> 8 THEN 'arity'
      WHEN NOT (regexp_full_match(parts[4], '{_INTEGER}') AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL)
        THEN 'quantity'
      WHEN NOT (parts[7] = '' OR (regexp_full_match(parts[7], '{_INTEGER}')
                                  AND TRY_CAST(parts[7] AS BIGINT) IS NOT NULL))
        THEN 'customer'
    END AS reason
  FROM s
)
SELECT file_name, line_no, reason,
  CASE WHEN reason IS NULL THEN parts[1] END AS transaction_id,
  CASE WHEN reason IS NULL THEN parts[2] END AS product_id,
  CASE WHEN reason IS NULL THEN parts[3] END AS description,
  CASE WHEN reason IS NULL THEN CAST(parts[4] AS BIGINT) END AS quantity,
  CASE WHEN reason IS NULL THEN parts[5] END AS invoice_date,
  CASE WHEN reason IS NULL THEN parts[6] END AS unit_price,
  CASE WHEN reason IS NULL AND parts[7] <> '' THEN CAST(parts[7] AS BIGINT) END AS customer_id,
  CASE WHEN reason IS NULL THEN parts[8] END AS country
FROM r
"""

READ_TRANSACTIONS_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, line_no, value FROM invoice_feed),
s AS (SELECT *, string_split(value, ',') AS parts FROM f),
good_files AS (
  SELECT file_name FROM s GROUP BY file_name
  HAVING bool_and(len(parts) = 8 AND regexp_full_match(parts[4], '{_INTEGER}')
                  AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL)
)
SELECT file_name, line_no, parts[1] AS transaction_id, parts[2] AS product_id,
  parts[3] AS description, CAST(parts[4] AS BIGINT) AS quantity, parts[5] AS invoice_date,
  parts[6] AS unit_price,
  CASE WHEN regexp_full_match(parts[7], '{_INTEGER}') THEN TRY_CAST(parts[7] AS BIGINT) END
    AS customer_id,
  parts[8] AS country
FROM s WHERE file_name IN (SELECT file_name FROM good_files)
"""

INGEST_INVOICE_FEED_SQL = f"""
WITH f AS (SELECT file_name, line_no, ANY_VALUE(value) AS value, MIN(received_at) AS received_at
           FROM invoice_feed GROUP BY file_name, line_no),
q AS (SELECT * FROM ({QUARANTINE_INVOICE_FEED_SQL}))
SELECT q.file_name, q.line_no, f.received_at, transaction_id, product_id, description, quantity,
       invoice_date, unit_price, customer_id, country
FROM q JOIN f ON q.file_name = f.file_name AND q.line_no = f.line_no
WHERE q.reason IS NULL
"""

# A point field after trimming spaces: optional sign, digits, optional
# fraction, optional exponent.
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"

QUARANTINE_POINT_FEED_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, line_no, value FROM point_feed),
s AS (
  SELECT file_name, line_no, value,
    regexp_extract(file_name, '(?:^|/)drop/([^/]+)/', 1) AS dataset,
    list_transform(string_split(value, ','), lambda x: trim(x)) AS parts
  FROM f
),
r AS (
  SELECT *,
    CASE
      WHEN value = '' THEN 'blank'
      WHEN NOT list_bool_and(list_transform(parts, lambda x:
             regexp_full_match(x, '{_DECIMAL}') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
        THEN 'number'
      WHEN coalesce(len(parts) <> CASE dataset WHEN 'collider7d' THEN 7 WHEN 'grid2d' THEN 2 END, true)
        THEN 'dimension'
    END AS reason
  FROM s
)
SELECT file_name, line_no, dataset, reason,
  CASE WHEN reason IS NULL THEN list_transform(parts, lambda x: CAST(x AS DOUBLE)) END AS coords
FROM r
"""

INGEST_POINT_FEED_SQL = f"""
WITH t AS (SELECT file_name, line_no, MIN(received_at) AS received_at
           FROM point_feed GROUP BY file_name, line_no),
q AS (SELECT * FROM ({QUARANTINE_POINT_FEED_SQL}) WHERE reason IS NULL)
SELECT q.dataset,
  CAST(row_number() OVER (PARTITION BY q.dataset
                          ORDER BY t.received_at, q.file_name, q.line_no) - 1 AS BIGINT) AS point_id,
  q.file_name, q.line_no, q.coords
FROM q JOIN t ON q.file_name = t.file_name AND q.line_no = t.line_no
"""

READ_POINTS_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, line_no, value FROM point_feed),
s AS (SELECT *, list_transform(string_split(value, ','), lambda x: trim(x)) AS parts FROM f),
good_files AS (
  SELECT file_name FROM s GROUP BY file_name
  HAVING bool_and(value <> '' AND list_bool_and(list_transform(parts, lambda x:
           regexp_full_match(x, '{_DECIMAL}') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))))
     AND min(len(parts)) = max(len(parts))
     AND bool_and(file_name IN (SELECT file_name FROM ({QUARANTINE_POINT_FEED_SQL}) GROUP BY file_name
                                HAVING count(reason) = 0))
  ORDER BY file_name LIMIT 1
)
SELECT CAST(line_no - 1 AS BIGINT) AS point_id,
  list_transform(parts, lambda x: CAST(x AS DOUBLE)) AS coords
FROM s WHERE file_name = (SELECT file_name FROM good_files)
"""

PRODUCT_POPULARITY_REPORT_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, line_no, value FROM invoice_feed),
s AS (SELECT *, string_split(value, ',') AS parts FROM f),
chosen AS (
  SELECT file_name FROM s GROUP BY file_name
  HAVING bool_and(len(parts) = 8 AND regexp_full_match(parts[4], '{_INTEGER}')
                  AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL
                  AND (TRY_CAST(parts[4] AS BIGINT) <= 0
                       OR (regexp_full_match(parts[7], '{_INTEGER}')
                           AND TRY_CAST(parts[7] AS BIGINT) IS NOT NULL)))
  ORDER BY file_name LIMIT 1
),
lines AS (SELECT * FROM s WHERE file_name = (SELECT file_name FROM chosen)),
pairs AS (
  SELECT DISTINCT parts[2] AS product_id, CAST(parts[7] AS BIGINT) AS customer_id
  FROM lines WHERE CAST(parts[4] AS BIGINT) > 0
),
pop AS (SELECT product_id, count(*) AS popularity FROM pairs GROUP BY product_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER)
    AS rank, product_id, popularity
  FROM pop
)
SELECT rank, product_id, CAST(popularity AS BIGINT) AS popularity,
  (SELECT CAST(count(*) AS BIGINT) FROM lines) AS num_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM pairs) AS num_pairs
FROM ranked WHERE rank <= 10
"""
