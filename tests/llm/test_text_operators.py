"""Text operators against brute force, other libraries and held-out rows. All texts are made up for the tests."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe, chat, decontaminate, hmm, hosts, langid, page_text, pii, simhash
from ledgerline.llm.components import smallest_reachable

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_DOCS = [(1, "a b c d"), (1, "a b c d"), (2, None), (3, ""), (4, " \n\t "), (5, "long " * 30_000), (None, "no id"), (6, "\x1c\x00é ẞ 🙂")]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like outputs."""
    rows = [(i, t, None if i == 2 else "h", "x", 1) for i, t in ODD_DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, fingerprint int")


# Byte-pair encoding


@pytest.fixture(scope="module")
def coders():
    return bpe.encoder(open(VOCABULARY, encoding="utf-8").read()), Tokenizer.from_file(VOCABULARY)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x24FF, exclude_categories=["Cs", "Cn"]) | st.sampled_from("aaabc '\"s<|>1\n"), max_size=60))
def test_ids_equal_the_tokenizer_librarys(coders, text):
    own, library = coders
    expected = library.encode(text, add_special_tokens=False).ids
    assert own.encode([text]) == [expected]
    assert own.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_short_pieces_merge_in_step_as_one_by_one(coders):
    coder = coders[0]
    rng = np.random.default_rng(3)
    pieces = ["".join(rng.choice(list("aaabehinorst0!éñ語"), n)) for n in rng.integers(1, bpe.SHORT_PIECE + 1, 2_000)]
    assert coder._merge_short(pieces) == coder._merge(pieces)


def test_special_tokens_in_a_text_and_a_forgetful_cache(coders):
    own, library = coders
    small = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read(), cached_words=2)
    for text in ("a<|endoftext|>B", "<|startoftext|><|startoftext|>", "ΑΣ ΑΣ.", "x" * 2000, "don't", None):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode([text]) == small.encode([text]) == [expected]


def test_encoding_keeps_rows_and_other_columns(odd):
    found = bpe.encode(odd, VOCABULARY, decoded="decoded").collect()
    assert len(found) == len(ODD_DOCS)
    assert found[0].ids == found[1].ids and found[0].source == "h"
    assert found[2].ids == [] and found[2].decoded == ""
    assert bpe.encode(odd.limit(0), VOCABULARY).collect() == []


# Near duplicates


def brute_fingerprint(text, n=3):
    import xxhash

    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(text=st.text(st.sampled_from("aB c\n\té\x85"), max_size=40))
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(text.encode(), 3) == brute_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 3])
def test_links_connect_exactly_what_brute_force_connects(spark, max_bits):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in [*values]:
        for n in (1, 2, 3, 4):
            for place in rng.sample(range(64), n):
                value ^= 1 << place
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    nodes = spark.createDataFrame([(int(v), int(v)) for v in signed], "node long, label long")
    links = simhash.near_links(nodes.select(F.col("node").alias("fingerprint")), max_bits)
    found = {r.node: r.label for r in smallest_reachable(nodes, links).collect()}
    expected = {int(v): int(v) for v in signed}
    for _ in signed:
        before = dict(expected)
        for v in signed:
            near = signed[np.bitwise_count((signed ^ v).view(np.uint64)) <= max_bits]
            expected[int(v)] = min(expected[int(w)] for w in near)
        if before == expected:
            break
    assert found == expected


def test_long_chains_and_unlinked_nodes(spark):
    nodes = spark.createDataFrame([(i, 100 - i) for i in range(30)] + [(99, None)], "node long, label long")
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(25, 25)], "src long, dst long")
    found = {r.node: r.label for r in smallest_reachable(nodes, links).collect()}
    assert found == {i: 80 if i <= 20 else 100 - i for i in range(30)} | {99: None}


def test_near_duplicates_of_odd_rows(odd):
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == len(ODD_DOCS)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[1] == 1 and groups[2] == groups[3] == groups[4] == 2
    assert simhash.near_duplicates(odd.limit(0)).collect() == []


# Benchmark items


def brute_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@given(pattern=st.text("abc", min_size=1, max_size=80), text=st.text("abc", max_size=90))
def test_bit_parallel_distance(pattern, text):
    assert decontaminate.best_match(pattern, text)[0] == brute_distance(pattern, text)


def test_every_copy_within_the_error_budget_is_found():
    rng = random.Random(2)
    item = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(30))
    finder = decontaminate.Finder([item], 0.08)
    budget = int(0.08 * len(item))
    for _ in range(200):
        copy = [*item]
        for _ in range(rng.randint(0, budget)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["z"], [copy[at], "z"]])
        text = "some words before " + "".join(copy) + " and after"
        found = finder.find(text)
        assert found and found[0][0] == brute_distance(item, decontaminate.plain(text))
    assert not finder.find(item[: len(item) // 2])


def test_leaks_over_blocks_and_odd_rows(spark, odd):
    items = spark.createDataFrame([(7, "A b  C d"), (7, "A b  C d"), (8, None), (9, ""), (None, "no id")], "item_id long, text string")
    found = decontaminate.with_leaks(odd, items, block_chars=3).collect()
    assert len(found) == len(ODD_DOCS)
    assert [[x.item for x in r.leaks] for r in found[:3]] == [[7], [7], []]
    assert [(x.item, x.distance, x.matched) for r in found if r.doc_id is None for x in r.leaks] == [(None, 0, "no id")]


# Language model


def test_likelihood_sums_all_state_paths():
    rng = np.random.default_rng(1)
    model = hmm.Model.first(rng.dirichlet(np.ones(5)), 3, seed=2)
    classes = rng.integers(0, 5, 6)
    total = sum(
        model.start[path[0]] * model.emit[classes[0], path[0]]
        * np.prod([model.move[a, b] * model.emit[c, b] for a, b, c in zip(path, path[1:], classes[1:], strict=False)])
        for path in itertools.product(range(3), repeat=6)
    )
    assert np.isclose(model.log10_likelihood(classes, np.array([6]))[0], np.log10(total))


def test_windows_do_not_change_the_likelihood(monkeypatch):
    rng = np.random.default_rng(3)
    model, lengths = hmm.Model.first(rng.dirichlet(np.ones(9)), 4), np.array([1, 700, 256, 257, 12])
    classes = rng.integers(0, 9, lengths.sum())
    found = model.log10_likelihood(classes, lengths)
    monkeypatch.setattr(hmm, "WINDOW", 1000)
    assert np.allclose(found, model.log10_likelihood(classes, lengths))


def test_scores_follow_the_counts_and_beat_single_word_frequencies(spark):
    rng = random.Random(4)
    tongues = [["la", "le", "li"], ["ko", "ku", "ka"]]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=60)), i % 7 == 2) for i in range(200)] + [(900, None, True), (901, "New Words", True)]
    found = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).toPandas().set_index("doc_id")
    counts = Counter(w for _, t, held in rows if not held for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        words = [*(text or "").lower().split(), ""]
        expected = sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert np.isclose(found.base_score[i], expected)
        assert (found.n_tokens[i], found.n_known[i], found.train_tokens[i]) == (len(words), sum(w in counts for w in words), n)
    held = found[found.held_out]
    assert held.score.sum() > held.base_score.sum()


def test_only_the_start_of_a_text_counts_as_a_start():
    rng = np.random.default_rng(5)
    model, lengths = hmm.Model.first(rng.dirichlet(np.ones(9)), 4), np.array([1, 700, 256, 257, 12])
    starts, _, emissions = model.expected_counts(rng.integers(0, 9, lengths.sum()), lengths)
    assert np.isclose(starts.sum(), len(lengths)) and np.isclose(emissions.sum(), lengths.sum())


@pytest.mark.parametrize("shipped", [2_200, 200_000])
def test_states_learn_rare_words_one_by_one(spark, monkeypatch, shipped):
    monkeypatch.setattr(hmm, "SHIPPED_WORDS", shipped)
    rng = random.Random(9)
    tongues = [["la", "le", "li"], ["ko", "ku", "ka"]]
    rare = [[f"{t}{i}-end" for i in range(300)] for t in "ab"]  # all end alike and occur four times
    rows = []
    for t in range(2):
        others = [f"{'xy'[t]}{i}" for i in range(1000)] * 8 + rare[t] * 4
        rng.shuffle(others)
        rows += [(" ".join(w for o in others[i : i + 40] for w in (o, rng.choice(tongues[t]))), False) for i in range(0, len(others), 40)]
    texts = [" ".join(w for o in rare[r][:100] for w in (o, tongues[t][0])) for t in range(2) for r in range(2)]
    rows = [(i, *row) for i, row in enumerate(rows + [(text, True) for text in texts])]
    found = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).filter("held_out").orderBy("doc_id").collect()
    own_a, mixed_a, mixed_b, own_b = (r.score for r in found)
    assert own_a > mixed_a + 10 and own_b > mixed_b + 10
    assert np.isclose(found[0].base_score, found[1].base_score) and all(r.n_known == r.n_tokens for r in found)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    (found,) = hmm.score_texts(rows).collect()
    assert (found.n_known, found.train_tokens, found.base_score) == (0, 0, 0.0)


# Quality rules


@given(text=st.text(st.sampled_from("ab \n#"), max_size=60))
def test_measures_equal_their_definitions(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    again = sum(bool(line.strip()) and line in lines[:i] for i, line in enumerate(lines))
    assert hosts.measure(text) == (len(words), sum(map(len, words)), text.count("#"), again, len(repeated))


def test_a_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [("bad", "short")] * 95 + [("bad", good)] * 5 + [("tiny", "short")] + [(f"h{i % 9}", good) for i in range(900)] + [(None, good)]
    found = hosts.judge(spark.createDataFrame(rows, "source string, text string"))
    kept = {tuple(r)[:2]: r[2] for r in found.groupBy("source", "base_failed").agg(F.bool_and("kept")).collect()}
    assert kept.pop(("bad", False)) is False and kept.pop((None, False)) is True
    assert all(value is not failed for (_, failed), value in kept.items())


def test_judging_odd_rows(odd):
    assert {r.kept for r in hosts.judge(odd).collect()} == {False}
    assert hosts.judge(odd.limit(0)).collect() == []


# Personal data


def definition(text):
    """Strict spans by plain patterns; quadratic on long words."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0:
            found.append((2, *m.span()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [(3, *m.span()) for m in phones if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


@settings(max_examples=500)
@given(text=st.lists(st.sampled_from(["a", "@", ".", "b-c", "1", "25", "300", "0", "+4", " ", "-", "(", "4111 1111 1111 1111", "10.0.0.1", "é"]), max_size=25).map("".join))
def test_strict_spans_equal_their_patterns(text):
    assert pii.base_spans(text) == definition(text)


def test_labelers_add_announced_secrets_and_leave_prose_alone(spark):
    # The keys and addresses are invented.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    rows = [(i, f'api_key = "{key[i % 7:]}{i}" mail me: ann{i}@example.com') for i in range(50)] + [(99, "Plain prose, 12 apples and 1990 pears."), (100, None)]
    found = {r.doc_id: r for r in pii.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([pii.KINDS[s.kind] for s in found[i].spans] == ["email", "secret"] for i in range(50))
    assert found[99].spans == found[100].spans == []
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == 'api_key = "<secret>" mail me: <email>' and clean[99] == rows[50][1] and clean[100] is None


def test_long_tokens_and_shortened_addresses_are_redacted(spark):
    # The tokens and addresses are invented.
    rng = random.Random(8)
    part = lambda n: "".join(rng.choices("ABCDEFGHabcdefgh0123456789_-", k=n))
    rows = [(i, f'token = "{part(40)}" from host 10.0.0.{i}') for i in range(50)]
    rows += [(100, f'token = "{part(900)}"'), (101, f'token: "eyJ{part(33)}.eyJ{part(150)}.{part(342)}"')]
    rows += [(102 + i, f"from host {a}, std::dec and a :: b") for i, a in enumerate(["2001:db8::1", "fe80::", "::ffff:7", "1:2:3:4:5:6:7:8"])]
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (clean[100], clean[101]) == ('token = "<secret>"', 'token: "<secret>"')
    assert {clean[102 + i] for i in range(4)} == {"from host <ip>, std::dec and a :: b"}


def test_long_runs_take_linear_time():
    for text in ("a1" * 1_000_000, ("a1" * 15 + ".") * 60_000, "1:" * 500_000, "1::" * 300_000):
        assert pii.proposals(text, []) is not None


# Pages


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>One<p>two<br>three", "One\n\ntwo\nthree"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>Name<th>N<tr><td>ab<td>1<tr><td>abcd<td>22</table>", "Name  N\nab    1\nabcd  22"),
        ("a<script>x < y</script><b hidden>no</b><i style='display: none'>no</i> b", "a b"),
        ("x &amp; y &lt;b&gt; < 3 <!-- gone", "x & y <b> < 3"),
        ('<a title="1 > 0">t</a><a title="open>rest', "trest"),
        ("<div>a</div><div>b</div></p></span>c", "a\nb\nc"),
        ("<pre> a\n  b</pre>", " a\n  b"),
        ("", ""),
        (None, None),
    ],
)
def test_page_layout(html, text):
    assert page_text.visible_text(html) == text


def test_deep_and_broken_pages_keep_their_text():
    assert page_text.visible_text("<div>" * 20_000 + "deep" + "<td>" * 5_000 + "er").split() == ["deep", "er"]
    assert page_text.visible_text("<a '" * 50_000 + ">end") is not None


# Languages


def test_unseen_words_fall_back_to_their_letters(spark):
    rng = random.Random(6)
    sounds = {"aa": ["lu", "mi", "so"], "bb": ["krt", "gor", "zek"]}
    make = lambda lang: "".join(rng.choices(sounds[lang], k=rng.randint(2, 6)))
    rows = [(lang, " ".join(make(lang) for _ in range(20))) for lang in sounds for _ in range(50)] + [(None, "x y z")]
    model = langid.learn(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(lang, " ".join(make(lang) for _ in range(5))) for lang in sounds for _ in range(40)]
    found = langid.identify(spark.createDataFrame(tests, "lang string, text string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 78 and all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("shipped", [1, 100])
def test_a_word_seen_once_counts_for_its_language(spark, monkeypatch, shipped):
    monkeypatch.setattr(langid, "SHIPPED_WORDS", shipped)
    rows = [("aa", "lu " * 30_000 + "gork"), ("bb", "gorka gorki " * 15_000)]
    model = langid.learn(spark.createDataFrame(rows, "lang string, text string"))
    texts = [("aa", "gork"), ("aa", "Gork lu"), ("bb", "gorku"), ("bb", "gorka gork gorki"), ("und", "1")]
    found = {r.text: r for r in langid.identify(spark.createDataFrame(texts, "lang string, line string").withColumn("text", F.col("line")), model).withColumnRenamed("line", "text").collect()}
    assert {text: found[text].lang_pred for _, text in texts} == {text: lang for lang, text in texts}
    once, never = 1 / 30_001, 1 / 60_002
    assert np.isclose(found["gork"].score, once / (once + never))


def test_texts_without_letters_are_undetermined(spark, odd):
    found = {r.doc_id: r.lang_pred for r in langid.identify(odd, [("en", 1, "a", 0.5)]).collect()}
    assert found[2] == found[3] == found[4] == "und" and found[1] == "en"
    assert {r.lang_pred for r in langid.identify(odd, []).collect()} == {"und"}


def test_numeric_signs_are_no_letters(spark):
    texts = {"½": "und", "² 1": "und", "½a": "en", "": "und"}
    rows = spark.createDataFrame([(t, "old", 9.0) for t in texts], "text string, lang_pred string, score double")
    found = langid.identify(rows.withColumn("line", F.col("text")), [("en", 1, "a", 0.5)])
    assert {r.line: r.lang_pred for r in found.collect()} == texts and found.columns == ["line", "lang_pred", "score"]
    assert langid.identify(rows.limit(0), [("en", 1, "a", 0.5)]).count() == 0


# Names that the operators use themselves


def test_callers_columns_survive_whatever_they_are_called(spark):
    # Made-up rows: an address to redact, twice, and a text without any.
    rows = spark.createDataFrame([("mail a@b.example", "x", 1)] * 2 + [(None, None, None)], "text string, source string, base int")
    rows = rows.withColumns({"spans": F.lit("s"), "_host": F.lit("h"), "kept": F.lit(5), "cell.a": F.lit(2)})
    redacted = pii.redact(rows)
    assert redacted.columns == rows.columns
    assert sorted(map(tuple, redacted.collect()), key=str) == sorted([("mail <email>", "x", 1, "s", "h", 5, 2)] * 2 + [(None, None, None, "s", "h", 5, 2)], key=str)
    assert pii.redact(rows.select("text")).count() == 3 and pii.redact(rows.limit(0)).count() == 0
    judged = hosts.judge(rows.drop("cell.a"))
    assert {r._host for r in judged.collect()} == {"h"} and judged.count() == 3 and hosts.judge(rows.drop("cell.a").limit(0)).count() == 0


# Preference pairs


def test_preferences_share_a_prompt_and_mask_all_but_the_answers(spark):
    said = lambda pair, side, *turns: [(pair, side, i, role, text) for i, (role, text) in enumerate(turns)]
    rows = said(1, "chosen", ("user", "hi"), ("assistant", "yes")) + said(1, "rejected", ("user", "hi"), ("assistant", "no"), ("user", None))
    rows += said(1, "chosen", ("user", "hi")) + said(2, "chosen", ("user", "a")) + said(2, "rejected", ("user", "a")) + said(3, "chosen", (None, "b"))
    found = {r.pair_id: r for r in chat.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert found[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert [s.trained for s in found[1].rejected] == [False, True, False, False]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert found[3].prompt == "" and found[3].chosen[0].text == "<|unknown|>\n" and found[3].rejected == []


def test_turns_without_a_pair_stay_apart(spark):
    # The turns are made up for the test.
    rows = [(None, "chosen", i % 2, "user", "hi") for i in range(6)] + [(1, side, 0, "user", "hi") for side in chat.SIDES]
    found = chat.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()
    assert sorted((r.pair_id or 0, r.prompt_turns, len(r.chosen)) for r in found) == [(0, 0, 2)] * 6 + [(1, 1, 0)]
