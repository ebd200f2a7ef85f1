"""Basket pair counts equal a brute-force count, including baskets split into many slices."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from salesmart.operators import baskets


def test_pairs_match_brute_force_with_sliced_baskets(spark):
    # Made-up baskets: one large basket (30 products) among small ones.
    rng = random.Random(1)
    rows = []
    for b in range(40):
        size = 30 if b == 0 else rng.randint(1, 4)
        for p in rng.sample(range(1, 60), size):
            rows.append((b % 7, 100 + b % 3, dt.date(2024, 1, 1 + b // 21), p))
    rows.append(rows[0])  # the same line twice counts once per basket
    df = spark.createDataFrame(rows, "customer_id long, store_id long, sale_date date, product_id long")
    got = sorted(map(tuple, baskets.co_purchased_pairs(df, min_baskets=2, chunk=4).collect()))
    groups = {}
    for c, s, d, p in rows:
        groups.setdefault((c, s, d), set()).add(p)
    counts = {}
    for items in groups.values():
        for pair in itertools.combinations(sorted(items), 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert got == sorted((a, b, n) for (a, b), n in counts.items() if n >= 2)
    assert got
