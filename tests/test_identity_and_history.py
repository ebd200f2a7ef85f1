"""Identity groups against a brute-force union-find; customer history merges."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from salesmart import schemas
from salesmart.operators import history, identity
from salesmart.sources.tables import read_table
from salesmart.sql import reference_sql
from tests.conftest import assert_same_rows, duck_for, rows_of_spark, sf_dir

UTC = dt.timezone.utc


def brute_force_groups(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, email, phone in records:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None and email.strip().lower():
            keys.append("e:" + email.strip().lower())
        if phone is not None and re.sub(r"[^0-9]", "", phone):
            keys.append("p:" + re.sub(r"[^0-9]", "", phone))
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return sorted(
        (cid, min(members), len(members))
        for members in groups.values()
        if len(members) >= 2
        for cid in members
    )


def test_identity_groups_match_union_find(spark):
    customers = read_table(spark, sf_dir("sf0.01"), "customers")
    records = [(r["customer_id"], r["email"], r["phone"]) for r in customers.collect()]
    got = rows_of_spark(identity.customer_identity_groups(customers))
    assert got == brute_force_groups(records)
    assert len(got) > 0


def test_identity_groups_are_transitive(spark):
    # Made-up contacts: 1-2 share an email (case and spaces differ), 2-3 a phone.
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (1, None, None, "A@x.com ", "555-1", None, None, None, None, None, None, None, "Y", ts),
        (2, None, None, "a@x.com", "(555) 2", None, None, None, None, None, None, None, "Y", ts),
        (3, None, None, "c@x.com", "5552", None, None, None, None, None, None, None, "Y", ts),
        (4, None, None, "", "", None, None, None, None, None, None, None, "Y", ts),
        (5, None, None, None, None, None, None, None, None, None, None, None, "Y", ts),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    assert rows_of_spark(identity.customer_identity_groups(df)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def _customer(cid, ts, segment, email="a@x"):
    return (cid, "A", "B", email, "1", "F", 30, "C", "S", 1, segment, None, "Y", dt.datetime(2024, 1, ts, tzinfo=UTC))


def test_scd1_ignores_older_late_versions_and_reruns(spark):
    first = spark.createDataFrame([_customer(1, 5, "Premium")], schemas.CUSTOMERS)
    late = spark.createDataFrame([_customer(1, 2, "Budget")], schemas.CUSTOMERS)
    dim = history.scd1_merge(history.scd1_merge(None, first), late)
    assert dim.first()["segment"] == "Premium"
    again = history.scd1_merge(dim, first)
    assert rows_of_spark(again) == rows_of_spark(dim)


def _merge(spark, base, versions):
    return history.merge_scd2_table(spark.createDataFrame(versions, schemas.CUSTOMERS), f"{base}/h", f"{base}/s", buckets=4)


def _spans(hist):
    return sorted((r["segment"], r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None, r["is_current"])
                  for r in hist.collect())


def test_scd2_merges_unchanged_versions_and_closes_current(spark):
    base = tempfile.mkdtemp(prefix="dims-")
    v = [_customer(1, 1, "Budget"), _customer(1, 2, "Budget"), _customer(1, 3, "Premium")]
    assert _spans(_merge(spark, base, v[:2])) == [("Budget", 1, None, True)]
    want = [("Budget", 1, 3, False), ("Premium", 3, None, True)]
    assert _spans(_merge(spark, base, v[2:])) == want
    assert _spans(_merge(spark, base, v)) == want


def test_scd2_late_version_splits_an_unchanged_span(spark):
    base = tempfile.mkdtemp(prefix="dims-")
    _merge(spark, base, [_customer(1, 1, "Budget"), _customer(2, 1, "Regular")])
    _merge(spark, base, [_customer(1, 3, "Budget")])
    got = _spans(_merge(spark, base, [_customer(1, 2, "Premium")]))
    assert got == [("Budget", 1, 2, False), ("Budget", 3, None, True), ("Premium", 2, 3, False), ("Regular", 1, None, True)]


def test_scd2_incremental_equals_full_load(spark):
    customers = read_table(spark, sf_dir("sf0.01"), "customers")
    cut = dt.datetime(2024, 6, 1, tzinfo=UTC)
    base = tempfile.mkdtemp(prefix="dims-")
    history.merge_scd2_table(customers.where(customers.updated_at >= cut), f"{base}/h", f"{base}/s", buckets=4)
    incremental = history.merge_scd2_table(customers.where(customers.updated_at < cut), f"{base}/h", f"{base}/s", buckets=4)
    con = duck_for(sf_dir("sf0.01"))
    assert_same_rows(incremental, con, reference_sql("customer_dim_scd2"))


def test_stored_dimensions_take_increments_and_reruns(spark):
    customers = read_table(spark, sf_dir("sf0.01"), "customers")
    cut = dt.datetime(2024, 6, 1, tzinfo=UTC)
    early, late = customers.where(customers.updated_at < cut), customers.where(customers.updated_at >= cut)
    con = duck_for(sf_dir("sf0.01"))
    base = tempfile.mkdtemp(prefix="dims-")
    history.upsert_scd1_table(early, f"{base}/d1", f"{base}/s1a", buckets=4)
    history.upsert_scd1_table(late, f"{base}/d1", f"{base}/s1b", buckets=4)
    stored = history.upsert_scd1_table(early, f"{base}/d1", f"{base}/s1c", buckets=4)  # an old batch again
    assert_same_rows(stored, con, reference_sql("customer_dim_scd1"))
    history.merge_scd2_table(early, f"{base}/d2", f"{base}/s2a", buckets=4)
    history.merge_scd2_table(late, f"{base}/d2", f"{base}/s2b", buckets=4)
    stored2 = history.merge_scd2_table(late, f"{base}/d2", f"{base}/s2c", buckets=4)  # rerun
    assert_same_rows(stored2, con, reference_sql("customer_dim_scd2"))


def test_a_long_chain_of_shared_contacts_is_one_group(spark):
    links = [(i, f"p{i // 2}@x", str(10_000 + (i + 1) // 2)) for i in range(600)]  # made-up contacts
    df = spark.createDataFrame(links, "customer_id long, email string, phone string")
    got = identity.customer_identity_groups(df).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(0, 600)} and len(got) == 600
