"""Data-quality checks on the invoice history.

Repeated lines (exact copies, and copies re-sent later), late arrivals, and
country or description texts that differ only in spelling all change what
the popularity queries count. These operators find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kcentric.sources.tables import TRANSACTION_FIELDS

INVOICE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _lines_together(tx: DataFrame) -> DataFrame:
    """``tx`` with all rows of a line in one task.

    Few lines are repeated, so merging them before they are exchanged would save
    little, and a task would hold nearly all lines of the file part that it reads.
    """
    return tx.repartition(*TRANSACTION_FIELDS)


def dedupe_invoice_lines(tx: DataFrame) -> DataFrame:
    """One row per line: rows equal in the eight fields (nulls equal) merge,
    keeping the earliest ``received_at``; ``copies`` counts the merged rows.

    Grouping on all eight fields spreads a hot product over many keys.
    """
    return _lines_together(tx).groupBy(*TRANSACTION_FIELDS).agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("long").alias("copies"),
    )


def invoice_line_duplicates(tx: DataFrame) -> DataFrame:
    """Lines that occur more than once, with their arrival span.

    ``exact_repeats`` = rows minus distinct arrival times. Counting the
    distinct times takes a first grouping that includes ``received_at``,
    then a second on the line alone.
    """
    per_time = _lines_together(tx).groupBy(*TRANSACTION_FIELDS, "received_at").agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_time.groupBy(*TRANSACTION_FIELDS).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("_times"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_line.where(F.col("copies") >= 2).select(
        "transaction_id",
        "product_id",
        "quantity",
        "customer_id",
        F.col("copies").cast("long"),
        "first_received",
        "last_received",
        (F.col("copies") - F.col("_times")).cast("long").alias("exact_repeats"),
    )


def invoice_time(invoice_date: Column) -> Column:
    """The invoice time read as UTC, independent of the session time zone;
    text that does not parse fails the query."""
    ts = F.try_to_timestamp(
        F.concat(invoice_date, F.lit("+00:00")), F.lit(INVOICE_TIME_FORMAT + "XXX")
    )
    return F.when(ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("unreadable invoice_date: "), F.coalesce(invoice_date, F.lit("null"))))
    )


def late_invoice_lines(tx: DataFrame, hours: float = 48.0) -> DataFrame:
    """Lines received more than ``hours`` after their invoice time, with the
    delay in fractional hours. Repeated rows are kept."""
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(invoice_time(F.col("invoice_date")))
    delay = micros.cast("double") / F.lit(3.6e9)
    return (
        tx.select(
            "transaction_id",
            "product_id",
            "quantity",
            "customer_id",
            "invoice_date",
            "received_at",
            delay.alias("delay_hours"),
        )
        .where(F.col("delay_hours") > F.lit(float(hours)))
    )


def normalized_country(country: Column) -> Column:
    """Country with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(country, r"(?U)^\s+|\s+$", ""))


def country_name_variants(tx: DataFrame) -> DataFrame:
    """Raw country values whose normalized form is shared by another raw value.

    Countries are first reduced to one row per raw value, so the window that
    groups spellings runs over the (small) set of distinct values.
    """
    per_value = (
        tx.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("long").alias("num_rows"))
        .withColumn("normalized", normalized_country(F.col("country")))
    )
    w = Window.partitionBy("normalized")
    return (
        per_value.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("normalized", "country", "num_rows")
    )


def product_description_variants(tx: DataFrame) -> DataFrame:
    """``product_id, description, num_rows, num_variants`` for products sold
    under two or more distinct (non-null) descriptions."""
    per_text = (
        tx.where(F.col("description").isNotNull())
        .groupBy("product_id", "description")
        .agg(F.count(F.lit(1)).cast("long").alias("num_rows"))
    )
    w = Window.partitionBy("product_id")
    return (
        per_text.withColumn("num_variants", F.count(F.lit(1)).over(w).cast("long"))
        .where(F.col("num_variants") >= 2)
        .select("product_id", "description", "num_rows", "num_variants")
    )
