"""Returned units traced to purchases, against a queue of single lots."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tillroll.operators.returns import match_returns
from tillroll.plans import from_tables
from tillroll.plans.from_tables import bronze
from tillroll.operators.analysis import returned_lines
from tillroll.operators.clean import exclude_cancelled

SCHEMA = ("invoice string, stockcode string, quantity int, invoicedate timestamp_ntz, customer_id int, "
          "is_cancelled boolean")


def settle(sales, returns):
    """Settle returns one after another, each from the earliest units left."""
    lots = defaultdict(lambda: ([], []))
    for side, rows in enumerate((sales, returns)):
        units = defaultdict(int)
        for r in rows:
            if r["customer_id"] != -1 and None not in (r["stockcode"], r["invoice"], r["invoicedate"]):
                units[r["customer_id"], r["stockcode"], r["invoicedate"], r["invoice"]] += abs(r["quantity"])
        for (customer, product, when, invoice), n in sorted(units.items()):
            lots[customer, product][side].append([when, invoice, n])
    out = []
    for owner, (sold, back) in lots.items():
        for when, invoice, n in back:
            for lot in sold:
                taken = min(n, lot[2]) if lot[0] <= when else 0
                if taken:
                    out.append((*owner, invoice, when, lot[1], lot[0], taken))
                    lot[2] -= taken
                    n -= taken
            if n:
                out.append((*owner, invoice, when, None, None, n))
    return sorted(out, key=str)


def test_random_sales_and_returns(spark):
    rng, rows = random.Random(5), []
    for k in range(1500):
        cancelled = rng.random() < 0.4
        rows.append((rng.choice([f"{'C' * cancelled}{k % 40}", f"{'C' * cancelled}x", None] if k % 50 == 0 else
                                [f"{'C' * cancelled}{k % 40}"]),
                     rng.choice(["A", "B", "a", None]), rng.randint(1, 9) * (-1 if cancelled else 1),
                     None if k % 97 == 0 else datetime(2024, 1, 1) + timedelta(hours=rng.randint(0, 60)),
                     rng.choice([-1, 1, 2, 3, 4, 5]), cancelled))
    df = spark.createDataFrame(rows, SCHEMA)
    got = match_returns(df.filter("not is_cancelled"), df.filter("is_cancelled"))
    dicts = [r.asDict() for r in df.collect()]
    want = settle([r for r in dicts if not r["is_cancelled"]], [r for r in dicts if r["is_cancelled"]])
    assert sorted(map(tuple, got.collect()), key=str) == want and len(want) > 300
    assert match_returns(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_whole_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    sales = exclude_cancelled(from_tables.silver(spark, folder)).collect()
    got = from_tables.match_returns(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == settle(sales, returned_lines(bronze(spark, folder)).collect())
