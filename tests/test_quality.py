"""Repeated invoice lines: memory of a task."""

from __future__ import annotations

import pytest

from kcentric.operators import quality as q

SCHEMA = (
    "transaction_id string, product_id string, description string, quantity long, invoice_date string, "
    "unit_price string, customer_id long, country string, received_at long"
)


@pytest.mark.parametrize("merge", [q.dedupe_invoice_lines, q.invoice_line_duplicates])
def test_lines_are_merged_only_once_they_are_spread(spark, merge):
    line = ("t1", "p", None, 2, "2026-01-01 00:00:00", "1.5", None, "x")
    rows = [(*line, 5), (*line, 3), (*line, 3), ("t2", *line[1:], 4)]
    found = merge(spark.createDataFrame(rows, SCHEMA))
    copies = {(r.transaction_id, r.copies) for r in found.collect()}
    assert ("t1", 3) in copies and copies <= {("t1", 3), ("t2", 1)}
    # A task that groups what it reads would hold a whole part of the file.
    plan = merge(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]
