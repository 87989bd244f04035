"""Quarantined orders, followed through later batches."""

from __future__ import annotations

from collections import defaultdict

import pytest

from starmart.operators import quality
from starmart.plans import follow_up
from starmart.session import new_run_dir
from starmart.sources import conform
from starmart.sources.store import TableStore, read_next_sources, read_sources


def _reasons_of_rows(sources) -> dict[int, list[list[str]]]:
    found = defaultdict(list)
    for row in quality.classify_batch(conform.union_sources(sources)).select("order_id", "_reasons").collect():
        found[row.order_id].append(row._reasons)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_quarantined_order_gets_its_outcome(spark, data_root, folder):
    path = str(data_root / folder)
    first, following = _reasons_of_rows(read_sources(spark, path)), _reasons_of_rows(read_next_sources(spark, path))
    expected = {}
    for order, rows in first.items():
        if any(rows):
            again = following.get(order)
            outcome = "loaded" if not all(rows) else "waiting" if again is None else "faulty_again" if all(again) else "corrected"
            expected[order] = (sorted({r for row in rows for r in row}), outcome)
    got = follow_up.run_follow_up_quarantine(spark, path).collect()
    assert len(got) == len(expected) > 0
    assert {r.order_id: (r.reasons, r.outcome) for r in got} == expected


def test_open_orders_wait_until_a_batch_corrects_them(spark):
    # Made up for this test: three batches of orders with the rules that their rows break.
    batches = [
        [(1, ["price"]), (2, ["status"]), (2, []), (3, ["dates"]), (3, ["price"]), (None, ["null:order_id"])],
        [(1, ["status"]), (4, ["price"])],
        [(1, []), (1, ["price"]), (3, []), (5, [])],
    ]
    store = TableStore(spark, new_run_dir(spark, "follow-up-test"))
    seen = []
    for batch in batches:
        result = follow_up.follow_up(store, spark.createDataFrame(batch, "order_id long, _reasons array<string>"))
        seen.append([{r.order_id: (r.reasons, r.outcome) for r in part.collect()} for part in result])
    assert seen == [
        [{2: (["status"], "loaded")}, {}],
        [{}, {1: (["price"], "faulty_again"), 3: (["dates", "price"], "waiting")}],
        [{}, {1: (["status"], "corrected"), 3: (["dates", "price"], "corrected"), 4: (["price"], "waiting")}],
    ]
    assert [tuple(r) for r in store.read(follow_up.OPEN_TABLE).collect()] == [(4, ["price"])]
