"""Key changes made all at once: swaps, chains, circles, clashes and blocked keys."""

from __future__ import annotations

import pytest

from ledgerline.maintenance.changes import key_change_outcomes, rekey


def test_requests_share_the_fate_of_their_chain(spark):
    table = spark.createDataFrame([(i,) for i in range(1, 41)], "id long")
    chain = {i: i + 1 for i in range(20, 30)}  # 30 keeps its key, so nobody in the chain can move
    passed_on = {i: i + 1 for i in range(31, 40)} | {40: 99}  # ends in a free key
    asked = [(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 50), (7, 50), (8, 51), (8, 52), (9, 53), (10, 9), (11, 8), (60, 61), (12, 12)]
    requests = spark.createDataFrame([*asked, *chain.items(), *passed_on.items(), (1, 2)], "old_key long, new_key long")
    found = {(r.old_key, r.new_key): r.outcome for r in key_change_outcomes(requests, table, "id", spark.createDataFrame([(9,), (None,)], "x long")).collect()}
    changed = [(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 50), (12, 12), *passed_on.items()]
    expected = dict.fromkeys(changed, "changed") | dict.fromkeys([(7, 50), (10, 9), (11, 8), *chain.items()], "taken")
    assert found == expected | {(8, 51): "ambiguous", (8, 52): "ambiguous", (9, 53): "blocked", (60, 61): "unknown"}


def test_rekey_refuses_two_new_keys_for_one(spark):
    table = spark.createDataFrame([(1,), (2,)], "id long")
    mapping = lambda *rows: spark.createDataFrame(rows, "old_key long, new_key long")
    assert sorted(r.id for r in rekey(table, "id", mapping((1, 5), (1, 5), (2, None))).collect()) == [2, 5]
    with pytest.raises(Exception, match="several new keys for 1"):
        rekey(table, "id", mapping((1, 5), (1, 6))).collect()
