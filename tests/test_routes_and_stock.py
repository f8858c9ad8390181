"""Subtotals, member history, stock moves and safest routes against SQL and brute force."""

import itertools
import math
import os
import random

import pytest

from ledgerline.operators.graph import safest_paths
from ledgerline.plans import ecom, ecom_sql, lend, lend_sql, stores, stores_sql
from ledgerline.sources.versions import read_current
from tests.compare import assert_same_rows, duck

CASES = [
    (ecom.ecom_sales_subtotals, ecom_sql.SALES_SUBTOTALS),
    (lend.lend_member_history, lend_sql.LOANS_WITH_MEMBER),
    (stores.retail_balance_stock, stores_sql.STOCK_MOVES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_report_equals_its_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same_rows(job(spark, root), duck(root), sql)


def test_member_history_is_replaced(spark, small_root, tmp_path):
    for _ in range(2):
        lend.lend_member_history(spark, small_root, str(tmp_path))
    history = read_current(spark, str(tmp_path), "member_history")
    assert history.count() == history.select("member_id", "valid_from").distinct().count()
    assert history.filter("valid_to <= valid_from").isEmpty()


def test_moves_even_out_the_stock(spark):
    rng = random.Random(3)
    stock = {(p, s): rng.randrange(50) for p in range(20) for s in range(rng.randrange(1, 9))}
    moves = stores.balance_stock(spark.createDataFrame([(*k, q) for k, q in stock.items()], "product_id long, store_id long, quantity int")).collect()
    assert not {(m.product_id, m.from_store_id) for m in moves} & {(m.product_id, m.to_store_id) for m in moves}
    for m in moves:
        assert m.quantity > 0
        stock[m.product_id, m.from_store_id] -= m.quantity
        stock[m.product_id, m.to_store_id] += m.quantity
    for p in range(20):
        left = [q for (product, _), q in stock.items() if product == p]
        assert max(left) - min(left) <= 1


def test_safest_paths_equal_all_paths_tried(spark):
    rng = random.Random(8)
    lanes = {(a, b): rng.choice([0.0, 0.5, 0.9, 1.0]) for a, b in itertools.permutations("abcdef", 2) if rng.random() < 0.35}
    expected = {}
    for n in range(2, 7):
        for route in itertools.permutations("abcdef", n):
            steps = list(itertools.pairwise(route))
            if all(s in lanes for s in steps):
                ends = route[0], route[-1]
                expected[ends] = max(expected.get(ends, 0.0), math.prod(lanes[s] for s in steps))
    found = safest_paths(spark.createDataFrame([(*k, v) for k, v in lanes.items()], "a string, b string, safety double"), "a", "b", "safety").collect()
    assert {(r.a, r.b) for r in found} == set(expected)
    for r in found:
        assert math.isclose(r.safety, expected[r.a, r.b]) and math.isclose(r.safety, math.prod(lanes[s] for s in itertools.pairwise(r.route)))
        assert (r.route[0], r.route[-1]) == (r.a, r.b) and len(set(r.route)) == len(r.route)
