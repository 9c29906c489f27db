"""Returned units traced back to the purchases they came from.

Units of one customer and product are numbered twice: in the order they were
bought, and in the order they were given back. As the oldest units go back
first, a return takes a run of consecutive numbers, and the purchases that
share these numbers are the ones it came from. Running sums give all numbers,
so nothing is paired that does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kcentric.operators.quality import dedupe_invoice_lines


def _movements(tx: DataFrame) -> DataFrame:
    """One row per customer, product, transaction and direction, with its units and time."""
    lines = dedupe_invoice_lines(tx.where("customer_id IS NOT NULL AND quantity <> 0"))
    return lines.groupBy(
        "customer_id", "product_id", "transaction_id", (F.col("quantity") < 0).alias("is_return")
    ).agg(
        F.abs(F.sum(F.col("quantity").cast("long"))).alias("units"),
        F.min("invoice_date").alias("time"),
    )


def match_returns_to_purchases(tx: DataFrame) -> DataFrame:
    """``customer_id, product_id, return_id, purchase_id, units``: what each
    return took from each purchase.

    Returns are served in order of time and transaction id, from the oldest
    purchase with units left that is not later than the return. Units without
    such a purchase have a null ``purchase_id``. Lines sent again count once;
    lines without a customer or quantity do not count. One customer's
    transactions with one product are sorted in one task, which spills to disk.
    """
    same = Window.partitionBy("customer_id", "product_id")
    # at equal times, purchases come first: a return may take from them
    so_far = same.orderBy("time", "is_return", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    in_turn = same.orderBy("time", "is_return", "transaction_id")
    bought = F.sum(F.when(F.col("is_return"), 0).otherwise(F.col("units"))).over(so_far)
    returned = F.sum(F.when(F.col("is_return"), F.col("units")).otherwise(0)).over(so_far)
    rows = _movements(tx).select("*", bought.alias("bought"), returned.alias("returned"))

    # the most that returns ever exceeded purchases by is what found no purchase so far
    lacking = F.greatest(F.lit(0), -F.min(F.col("bought") - F.col("returned")).over(so_far))
    rows = rows.withColumn("lacking", lacking)
    rows = rows.withColumn("lacked", F.coalesce(F.lag("lacking").over(in_turn), F.lit(0)))
    unmatched = F.col("lacking") - F.col("lacked")
    start = F.when(F.col("is_return"), F.col("returned") - F.col("units") - F.col("lacked")).otherwise(
        F.col("bought") - F.col("units")
    )
    rows = rows.select("*", unmatched.alias("unmatched"), start.alias("start"))

    # between two neighbouring starts, all units share one purchase and one return
    along = same.orderBy("start", "is_return", "time", "transaction_id")
    latest = along.rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("units") - F.col("unmatched")
    taking = F.when(F.col("is_return") & (F.col("units") > F.col("unmatched")), F.struct("transaction_id", end.alias("end")))
    rows = rows.select(
        "*",
        F.last(F.when(~F.col("is_return"), F.col("transaction_id")), ignorenulls=True).over(latest).alias("purchase"),
        F.last(taking, ignorenulls=True).over(latest).alias("taking"),
        F.lead("start").over(along).alias("next_start"),
    )
    shared = F.least("next_start", "taking.end") - F.col("start")  # least skips a null
    found = F.array(
        F.struct(
            F.col("taking.transaction_id").alias("return_id"),
            F.col("purchase").alias("purchase_id"),
            F.when(F.col("taking").isNotNull(), shared).alias("units"),
        ),
        F.struct(
            F.col("transaction_id").alias("return_id"),
            F.lit(None).cast("string").alias("purchase_id"),
            F.col("unmatched").alias("units"),
        ),
    )
    return rows.select("customer_id", "product_id", F.inline(found)).where("units > 0")
