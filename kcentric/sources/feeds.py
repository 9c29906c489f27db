"""Raw text lines: parsing, validation and quarantine.

A *lines* DataFrame has ``file_name, line_no, value`` (plus ``received_at``
for feeds): one row per text line, ``line_no`` 1-based within its file. The
feed tables already have this shape; :func:`text_lines` builds it from text
files.

Invoice lines are split at every comma, with no quoting or trimming, into
exactly eight fields. Point lines are comma-separated decimal numbers;
spaces around a field are ignored.

The strict readers (:func:`read_transactions`, :func:`read_points`) fail
the whole query on a malformed line. The check is a filter whose condition
raises, so it runs on every line even when the caller keeps only some
columns. The quarantine readers instead label each line with the first
reason it is unusable and parse only the good ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.functions.text import DECIMAL_PATTERN, integer_or_null, is_integer_text
from kcentric.sources.tables import TRANSACTION_FIELDS

# Coordinate count of each point dataset.
POINT_DIMENSIONS = {"collider7d": 7, "grid2d": 2}


def text_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``file_name, line_no, value`` for every line of the given text files.

    Only ``\\n`` ends a line, so carriage returns stay in the text. Line
    numbers are computed without a global sort: each row's position inside
    its input split comes from ``monotonically_increasing_id`` (rows of one
    split are read in file order by one task), and the line counts of the
    earlier splits of the same file are added as an offset. Both auxiliary
    tables have one row per split. File planning is deterministic, so the
    two reads of the scan agree on the ids.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            "value",
        )
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_name",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
    )
    numbered = raw.join(offsets, ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("long").alias("line_no"),
        "value",
    )


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def invoice_line_reason(value: Column) -> Column:
    """The first reason an invoice text line is unusable, or null.

    ``blank`` (empty), ``arity`` (not 8 comma-separated fields), ``quantity``
    (field 4 is not a 64-bit integer), ``customer`` (field 7 is neither
    empty nor such an integer).
    """
    f = _fields(value)
    return (
        F.when(value == F.lit(""), F.lit("blank"))
        .when(F.size(f) != F.lit(8), F.lit("arity"))
        .when(~is_integer_text(F.get(f, 3)), F.lit("quantity"))
        .when(~((F.get(f, 6) == F.lit("")) | is_integer_text(F.get(f, 6))), F.lit("customer"))
    )


def _parsed_invoice_columns(value: Column, ok: Column) -> list[Column]:
    f = _fields(value)
    cols = []
    for i, name in enumerate(TRANSACTION_FIELDS):
        field = F.get(f, i)
        if name == "quantity":
            c = field.try_cast("bigint")
        elif name == "customer_id":
            c = integer_or_null(field)
        else:
            c = field
        cols.append(F.when(ok, c).alias(name))
    return cols


def read_transactions(lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Parse invoice text lines into the eight typed transaction fields.

    Fails the query on a line that is not 8 fields or whose quantity is not
    an integer (blank lines and headers included). Text fields stay
    verbatim; a customer that is not an integer becomes null.
    """
    if files is not None:
        lines = lines.where(F.col("file_name").isin(list(files)))
    f = _fields(F.col("value"))
    good = (F.size(f) == F.lit(8)) & is_integer_text(F.get(f, 3))
    guard = F.when(good, F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed invoice line "),
                F.col("file_name"),
                F.lit(":"),
                F.col("line_no").cast("string"),
            )
        )
    )
    checked = lines.where(guard)
    return checked.select(
        "file_name", "line_no", *_parsed_invoice_columns(F.col("value"), F.lit(True))
    )


def read_transactions_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """:func:`read_transactions` over headerless text files."""
    return read_transactions(text_lines(spark, paths))


def quarantine_invoice_feed(feed: DataFrame) -> DataFrame:
    """One row per feed line: ``reason`` (null if good) and the parsed fields of
    good lines (null for bad ones)."""
    reason = invoice_line_reason(F.col("value"))
    labelled = feed.withColumn("reason", reason)
    return labelled.select(
        "file_name",
        "line_no",
        "reason",
        *_parsed_invoice_columns(F.col("value"), F.col("reason").isNull()),
    )


def point_dataset(file_name: Column, folder: str = "drop") -> Column:
    """The dataset of a point file: the path segment after ``folder``."""
    return F.regexp_extract(file_name, rf"(?:^|/){folder}/([^/]+)/", 1)


def _point_fields(value: Column) -> Column:
    return F.transform(F.split(value, ",", -1), lambda x: F.trim(x))


def _number_ok(field: Column) -> Column:
    v = field.try_cast("double")
    return (
        field.rlike(DECIMAL_PATTERN)
        & v.isNotNull()
        & ~F.isnan(v)
        & (F.abs(v) != F.lit(float("inf")))
    )


def _all_numbers(fields: Column) -> Column:
    return F.coalesce(F.forall(fields, _number_ok), F.lit(False))


def _coords(fields: Column) -> Column:
    return F.transform(fields, lambda x: x.try_cast("double"))


def point_line_reason(value: Column, dim: Column) -> Column:
    """The first reason a point line is unusable, or null.

    ``blank`` (empty), ``number`` (a field, spaces ignored, is empty or not
    a finite decimal number), ``dimension`` (wrong field count).
    """
    fields = _point_fields(value)
    return (
        F.when(value == F.lit(""), F.lit("blank"))
        .when(~_all_numbers(fields), F.lit("number"))
        .when(F.coalesce(F.size(fields) != dim, F.lit(True)), F.lit("dimension"))
    )


def _dimension_of(dataset: Column, dimensions: dict[str, int]) -> Column:
    expr = None
    for name, d in dimensions.items():
        expr = (
            F.when(dataset == F.lit(name), F.lit(d))
            if expr is None
            else expr.when(dataset == F.lit(name), F.lit(d))
        )
    return expr if expr is not None else F.lit(None).cast("int")


def quarantine_point_feed(
    feed: DataFrame, dimensions: dict[str, int] | None = None
) -> DataFrame:
    """``file_name, line_no, dataset, reason, coords`` for every point feed line."""
    dims = dimensions or POINT_DIMENSIONS
    dataset = point_dataset(F.col("file_name"))
    labelled = feed.withColumn("dataset", dataset).withColumn(
        "reason", point_line_reason(F.col("value"), _dimension_of(F.col("dataset"), dims))
    )
    return labelled.select(
        "file_name",
        "line_no",
        "dataset",
        "reason",
        F.when(F.col("reason").isNull(), _coords(_point_fields(F.col("value")))).alias("coords"),
    )


def quarantine_weighted_point_feed(
    feed: DataFrame, dimensions: dict[str, int] | None = None
) -> DataFrame:
    """``feed`` plus ``dataset, reason, coords, weight`` for every line, whose last
    field is the weight of the point before it.

    The reasons are those of :func:`point_line_reason`, after ``weight`` for a last
    field that, spaces ignored, is no whole number of at least 1 in digits.
    """
    fields = _point_fields(F.col("value"))
    before, last = F.slice(fields, 1, F.greatest(F.size(fields) - 1, F.lit(0))), F.element_at(fields, -1)
    weight = F.when(last.rlike(r"^[0-9]+\z"), last.try_cast("bigint"))
    dim = _dimension_of(F.col("dataset"), dimensions or POINT_DIMENSIONS)
    reason = (
        F.when(F.col("value") == F.lit(""), F.lit("blank"))
        .when(F.coalesce(weight, F.lit(0)) < 1, F.lit("weight"))
        .when(~_all_numbers(before), F.lit("number"))
        .when(F.coalesce(F.size(before) != dim, F.lit(True)), F.lit("dimension"))
    )
    labelled = feed.withColumn("dataset", point_dataset(F.col("file_name"), "weighted")).withColumn("reason", reason)
    good = F.col("reason").isNull()
    return labelled.withColumn("coords", F.when(good, _coords(before))).withColumn("weight", F.when(good, weight))


def read_points(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """``point_id, coords`` for every line of one point file, ``point_id`` being
    the 0-based line number.

    Fails on a blank line, an empty or non-numeric field (``nan``, ``inf``
    and ``1_000`` included) or lines with different field counts.
    """
    if file_name is not None:
        lines = lines.where(F.col("file_name") == F.lit(file_name))
    fields = _point_fields(F.col("value"))
    sizes = lines.agg(F.min(F.size(fields)).alias("lo"), F.max(F.size(fields)).alias("hi")).collect()[0]
    same = sizes["lo"] is not None and sizes["lo"] == sizes["hi"]
    good = (F.col("value") != F.lit("")) & _all_numbers(fields) & F.lit(same)
    guard = F.when(good, F.lit(True)).otherwise(
        F.raise_error(
            F.concat(F.lit("malformed point line "), F.col("line_no").cast("string"))
        )
    )
    return lines.where(guard).select(
        (F.col("line_no") - 1).cast("long").alias("point_id"),
        _coords(fields).alias("coords"),
    )


def read_points_text(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_points` over one text file."""
    return read_points(text_lines(spark, path))
