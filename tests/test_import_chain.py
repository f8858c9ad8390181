"""Taking over a second chain: new ids, references, rows set apart, and continuing where the last import ended."""

from __future__ import annotations

from ledgerline.plans.stores import import_chain
from ledgerline.sources.versions import read_current


def tables(spark, stores, staff, stocks, orders):
    return {
        "stores": spark.createDataFrame(stores, "store_id long, store_name string"),
        "store_staff": spark.createDataFrame(staff, "staff_id long, store_id long, manager_id long"),
        "store_stocks": spark.createDataFrame(stocks, "store_id long, product_id long"),
        "store_orders": spark.createDataFrame(orders, "order_id long, store_id long, staff_id long"),
    }


def rows(spark, path, name):
    return sorted(map(tuple, read_current(spark, path, name).collect()), key=str)


def test_imports_continue_the_ids_and_keep_references(spark, tmp_path):
    path = str(tmp_path)
    own = tables(spark, [(1, "a"), (4, "b")], [(10, 1, None)], [(1, 7)], [(100, 1, 10)])
    other = tables(
        spark,
        [(2, "c"), (1, "d")],
        [(5, 2, 6), (6, 1, 99), (7, 3, 5)],  # store 3 and staff member 99 don't exist
        [(2, 8), (3, 8)],
        [(9, 2, 5), (8, 1, 6), (3, 1, 7), (4, 3, 5)],
    )
    found = import_chain(own, other, path)
    assert sorted(map(tuple, found.collect())) == [(8, 101, 5, 12), (9, 102, 6, 11)]
    assert rows(spark, path, "stores") == [(1, "a"), (4, "b"), (5, "d"), (6, "c")]
    assert rows(spark, path, "store_staff") == [(10, 1, None), (11, 6, 12), (12, 5, None)]
    assert rows(spark, path, "store_stocks") == [(1, 7), (6, 8)]
    assert rows(spark, path, "store_staff_set_apart") == [(7, 3, 5, "unknown store")]
    assert rows(spark, path, "store_orders_set_apart") == [(3, 1, 7, "unknown staff member"), (4, 3, 5, "unknown store")]

    # The last order given, 102, has since been deleted: its id is not given again.
    combined = {name: read_current(spark, path, name) for name in own}
    combined["store_orders"] = combined["store_orders"].filter("order_id < 102")
    assert sorted(map(tuple, import_chain(combined, other, path).collect())) == [(8, 103, 7, 14), (9, 104, 8, 13)]
