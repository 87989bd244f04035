"""Identity linking against a brute-force union-find; surrogate keys against a global rank."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators import components
from starmart.operators.merge import assign_surrogate_keys
from starmart.plans import people
from starmart.sources import conform
from starmart.session import stage
from starmart.sources.store import read_sources


def brute_force_people(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for cid, email in records:
        union(("r", cid, email), ("id", cid))
        union(("r", cid, email), ("email", email.strip().lower()))
    groups = {}
    for cid, email in records:
        groups.setdefault(find(("r", cid, email)), []).append((cid, email))
    out = {}
    for members in groups.values():
        person = min(c for c, _ in members)
        for m in members:
            out[m] = (person, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_match_union_find(spark, data_root, folder):
    union_rows = conform.union_sources(read_sources(spark, str(data_root / folder)))
    got = {(r.customer_id, r.customer_email): (r.person_id, r.group_size)
           for r in people.resolve_customer_identities(union_rows).collect()}
    records = [(r.customer_id, r.customer_email) for r in
               union_rows.where("customer_email is not null").select("customer_id", "customer_email").distinct().collect()]
    assert got == brute_force_people(records)


def test_long_chain_links_transitively(spark):
    # A made-up chain: record k shares its id with record k+1's email group, 40 links long.
    rows = []
    for k in range(40):
        rows.append((k, f"p{k}@x.test"))
        rows.append((k + 1, f" P{k}@X.test "))
    df = spark.createDataFrame(rows, "customer_id long, customer_email string")
    got = {(r.customer_id, r.customer_email): (r.person_id, r.group_size)
           for r in people.resolve_customer_identities(df).collect()}
    assert set(got.values()) == {(0, 80)}


def test_long_ordered_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "stage", lambda df, label: rounds.append(label) or stage(df, label))
    chain = spark.range(320).selectExpr("id AS a", "id + 1 AS b")
    got = components.connected_components(chain).collect()
    assert len(got) == 321 and {r.component for r in got} == {0}
    assert len(rounds) <= 12


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.text(alphabet="abcxyzé ", min_size=0, max_size=4), min_size=0, max_size=60, unique=True),
    parts=st.integers(min_value=1, max_value=7),
    start=st.integers(min_value=0, max_value=10**12),
)
def test_surrogate_keys_are_a_global_rank(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r.k: r.id for r in assign_surrogate_keys(df, ["k"], start, "id", num_partitions=parts).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: start + i + 1 for i, k in enumerate(ordered)}
