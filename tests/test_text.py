"""Numbers in text fields: only signs, digits, fraction and exponent count."""

from __future__ import annotations

from pyspark.sql import functions as F

from kcentric.functions.text import is_decimal_text, is_integer_text


def test_trailing_line_breaks_are_refused(spark):
    rows = [("5", True, True), ("5\r", False, False), ("5\n", False, False), ("-2.5e3", False, True), ("2.5\r\n", False, False)]
    fields = spark.createDataFrame(rows, "field string, whole boolean, decimal boolean")
    wrong = fields.where((is_integer_text(F.col("field")) != F.col("whole")) | (is_decimal_text(F.col("field")) != F.col("decimal")))
    assert wrong.count() == 0
