import os

import numpy as np
import pytest
import tiktoken

from ledgerline.llm import training_order


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_hits_every_slot_once(size):
    found = training_order.permute(np.arange(size), size, key=3)
    assert sorted(found) == list(range(size))


def test_shards_hold_all_texts_and_can_be_read_from_any_slot(spark, vocabulary, tmp_path):
    texts = [f"text {i} says {'word ' * (i % 40)}" for i in range(300)] + [None, "", "é\n\0 x"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    shards = training_order.write_in_training_order(docs, vocabulary, str(tmp_path / "out"), length=32, shard_sequences=20)
    rows = sorted(shards.collect())
    total = sum(r.n_sequences for r in rows)
    assert [r.first_slot for r in rows] == list(range(0, total, 20))
    assert all(r.n_sequences == 20 for r in rows[:-1])

    slots = {r.slot: r.tokens for r in training_order.read_slots(shards, 0, total).collect()}
    assert sorted(slots) == list(range(total))
    part = training_order.read_slots(shards, 15, 45).collect()
    assert {r.slot: r.tokens for r in part} == {s: slots[s] for s in range(15, 45)}

    ranks = training_order.read_ranks(vocabulary)
    coder = tiktoken.Encoding("test", pat_str=training_order.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = sorted(i for t in texts for i in coder.encode_ordinary(t or ""))
    assert sorted(i for tokens in slots.values() for i in tokens if i != len(ranks)) == expected


def test_an_empty_table_gives_no_shard(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "text string")
    assert training_order.write_in_training_order(docs, vocabulary, str(tmp_path / "none")).collect() == []
