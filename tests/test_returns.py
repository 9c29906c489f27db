"""Returns matched to purchases, against a plain version that serves them unit by unit."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from kcentric.operators.returns import match_returns_to_purchases
from kcentric.sources.tables import invoice_lines

SCHEMA = (
    "transaction_id string, product_id string, description string, quantity long, invoice_date string, "
    "unit_price double, customer_id long, country string, received_at string"
)


def plain(rows):
    """The expected result as a counter of units, from ``SCHEMA`` rows."""
    moves = defaultdict(lambda: [0, "~"])
    for tid, product, _, quantity, date, _, customer, *_ in {tuple(r[:8]) for r in rows}:
        if customer is not None and quantity:
            move = moves[customer, product, quantity < 0, tid]
            move[0] += abs(quantity)
            move[1] = min(move[1], date)
    purchases, found = defaultdict(list), Counter()
    for (customer, product, is_return, tid), (units, time) in moves.items():
        if not is_return:
            purchases[customer, product].append([time, tid, units])
    returns = sorted((time, tid, c, p, units) for (c, p, back, tid), (units, time) in moves.items() if back)
    for time, tid, customer, product, units in returns:
        for purchase in sorted(purchases[customer, product], key=lambda x: x[:2]):
            taken = min(units, purchase[2]) if purchase[0] <= time else 0
            if taken:
                # the list in ``purchases`` holds the same objects, so this is remembered
                purchase[2] -= taken
                units -= taken
                found[customer, product, tid, purchase[1]] += taken
        if units:
            found[customer, product, tid, None] += units
    return found


def found_in(df):
    rows = match_returns_to_purchases(df).collect()
    found = {tuple(r[:4]): r.units for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_histories(spark):
    random.seed(4)
    rows = []
    for _ in range(1500):
        quantity = random.choice([None, 0, 1, 2, 5, 9, -1, -2, -4, -8])
        day = f"2026-01-{random.randrange(1, 20):02} 10:00:00"
        customer = random.choice([None, 1, 2, 3, 4, 5, 6])
        rows.append((f"t{random.randrange(400)}", random.choice("abcdef"), None, quantity, day, 1.0, customer, None, "x"))
    rows += [(*r[:8], "sent again") for r in rows[:300]]
    assert found_in(spark.createDataFrame(rows, SCHEMA)) == plain(rows)


def test_purchase_and_return_at_one_time(spark):
    line = lambda tid, quantity, day: (tid, "a", None, quantity, f"2026-01-0{day}", 1.0, 1, None, "x")
    rows = [line("early", -2, 1), line("p", 3, 2), line("b", -2, 2), line("c", -2, 3), line("q", 5, 4)]
    want = {(1, "a", "early", None): 2, (1, "a", "b", "p"): 2, (1, "a", "c", "p"): 1, (1, "a", "c", None): 1}
    assert found_in(spark.createDataFrame(rows, SCHEMA)) == want == plain(rows)
    assert found_in(spark.createDataFrame([], SCHEMA)) == {}


def test_whole_tables(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        lines = invoice_lines(spark, folder)
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        rows = [tuple(r) for r in lines.select(*columns).collect()]
        assert found_in(lines) == plain(rows)
