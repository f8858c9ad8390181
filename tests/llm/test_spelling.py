"""Spelling variants against a comparison of all pairs of small made-up word lists."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm.spelling import group_spellings, letter_runs, near_words, variant_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_forms(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    most = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in near.items() if found}
    forms = {w: o for w, o in most.items() if counts[o] >= ratio * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, len(near[w]), counts.get(forms.get(w))))
    return out


@pytest.mark.parametrize("letters,longest", [("ab", 6), ("abcé", 4), ("a", 12)])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters, longest):
    rng = random.Random(longest)
    counts = {"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))): rng.choice([1, 2, 5, 9, 30, 200, 2000]) for _ in range(90)}
    found = variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio=5)
    assert {tuple(r) for r in found.collect()} == expected_forms(counts, 5)


def test_each_near_pair_comes_once(spark):
    words = ["aaab", "aaaab", "aaaaab", "baaab", "aab", "aaaa", "aaa"]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).select("one.word", "other.word").collect()
    pairs = [tuple(sorted(r)) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_texts_are_counted_whole_and_odd_rows_have_no_words(spark):
    long_word = "long" * 5_000  # one made-up word of 20,000 letters, and one with a letter missing
    texts = [None, "", " 1 2 ", "Étude ÉTUDE étude", f"{long_word} " * 25 + f"{long_word[:-1]} " * 5, *["Garden gardens GARDEN,gardin"] * 5, "garden " * 15]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    counts: dict[str, int] = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            counts[run] = counts.get(run, 0) + 1
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {tuple(r) for r in group_spellings(rows).collect()}
    assert found == expected_forms(kept, 5)
    assert ("gardin", "garden", "garden", 5, 1, 25) in found and (long_word[:-1], long_word, long_word, 5, 1, 25) in found
    assert group_spellings(rows.limit(0)).count() == 0
    assert letter_runs("ÀB-c×d") == ["Àb", "c×d"]
