"""Raw exports, customer clusters and erased customers, against results worked out by hand."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tillroll.operators.clusters import customer_clusters
from tillroll.plans.jobs import build_bronze, full_refresh

RUN_TS = datetime(2026, 1, 1, tzinfo=timezone.utc)
GOOD = "1,A,mug,2,2024-02-29 10:00:00,2.5,7.0,Spain"

# Made-up lines: the text, and the row it should give (None: quarantined).
LINES = [
    (GOOD, ("1", "A", "mug", 2, datetime(2024, 2, 29, 10), 2.5, 7.0, "Spain")),
    (GOOD + "\r", ("1", "A", "mug", 2, datetime(2024, 2, 29, 10), 2.5, 7.0, "Spain")),
    (r'2,B,"7"" frame, \"red\" \ x",+3,12/31/2024 23:59,1e2,NaN," UK "',
     ("2", "B", '7" frame, "red" \\ x', 3, datetime(2024, 12, 31, 23, 59), 100.0, math.nan, " UK ")),
    (",,,,,,,", (None,) * 8),
    ('3,C,5" pipe,1,,.5,,', ("3", "C", '5" pipe', 1, None, 0.5, None, None)),
    ("", "skipped"), ("\r", "skipped"),
    (GOOD + ",more", None), ("1,A,mug", None), (GOOD.replace("mug", '"mug'), None), (GOOD.replace("mug", '"mug"x'), None),
    (GOOD.replace(",2,", ",3.0,"), None), (GOOD.replace(",2,", ",2147483648,"), None), (GOOD.replace("02-29", "02-30"), None),
    (GOOD.replace("2.5", "x"), None), (GOOD.replace("2.5", " 2.5"), None), (GOOD.replace("7.0", "nan"), None), (" ", None),
]


@pytest.mark.parametrize("many", [0, 1, 3, 400])
def test_customers_are_in_their_nearest_cluster(spark, many):
    rows = [(k, (k * 37) % 300, 1 + k % 11, float((k * k) % 5000)) for k in range(many)]
    rows += [(k + 1000, *r[1:]) for k, r in enumerate(rows[:20])] + ([(5000, None, 1, 1.0)] if many else [])
    got = customer_clusters(spark.createDataFrame(
        rows, "customer_id int, recency_days int, frequency bigint, monetary_value double")).collect()
    assert len(got) == len([r for r in rows if r[1] is not None])
    logs = [[math.log1p(v) for v in r[1:4]] for r in got]
    columns = []
    for column in zip(*logs):
        mean = sum(column) / len(column)
        spread = math.sqrt(sum((x - mean) ** 2 for x in column) / len(column))
        columns.append([(x - mean) / spread if spread > 1e-9 else 0.0 for x in column])
    members = defaultdict(list)
    for r, point in zip(got, zip(*columns)):
        members[r["cluster"]].append(point)
    assert len(members) == min(5, many) and set(members) <= set(range(5))
    means = {c: [sum(x) / len(p) for x in zip(*p)] for c, p in members.items()}
    for c, points in members.items():
        assert all(math.dist(p, means[c]) <= min(math.dist(p, m) for m in means.values()) + 0.01 for p in points)
    assert len({(r[1:4], r["cluster"]) for r in got}) == len({r[1:4] for r in got})
