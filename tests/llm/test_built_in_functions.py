"""Operators made of built-in functions, against brute-force versions in plain Python."""

import re

from strata.llm import decontaminate, mixing, quality_rules
from tests.llm.texts import DOCS_SCHEMA, documents, odd_texts, prose


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_counts(text):
    words, text = split(text), text or ""
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if split(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_brute_force(spark):
    texts = odd_texts()
    rows = quality_rules.judge(quality_rules.count_text(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_rules_keep_prose_and_reject_symbols(spark):
    clean = "The river of the town is quiet and the light on the stones was good for walking home this evening."
    symbols = " ".join(w + "***" for w in clean.split())
    rows = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.count_text(documents(spark, [clean, symbols]))).collect()}
    assert rows == {0: True, 1: False}


def test_rules_on_an_empty_table(spark):
    assert quality_rules.judge(quality_rules.count_text(documents(spark, []))).count() == 0


def bench_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_overlap(text, items):
    words, hit, found = bench_words(text), set(), set()
    for item, item_text in items:
        w = bench_words(item_text)
        k = min(10, len(w))
        windows = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()
        for i in range(len(words) - k + 1):
            if tuple(words[i : i + k]) in windows:
                hit |= set(range(i, i + k))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def check_overlap(spark, texts, items):
    benchmark = spark.createDataFrame([(i, t, "extra") for i, t in items], "item_id long, text string, words string")
    rows = decontaminate.find_overlap(documents(spark, texts), benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r.items) == expected_overlap(texts[r.doc_id], items)


def test_benchmark_overlap_matches_brute_force(spark):
    item, other = prose(25, 50), prose(14, 51)
    texts = odd_texts() + [
        prose(5, 60) + " " + item.upper().replace("É", "é") + " " + prose(7, 61),
        prose(3, 62) + ", " + " ".join(item.split()[4:14]) + "!",
        " ".join(item.split()[4:13]),
        other + " - " + other + " " + item,
    ]
    check_overlap(spark, texts, [(7, item), (12, other), (3, None), (4, ""), (5, other)])


def test_benchmark_items_shorter_than_a_window(spark):
    check_overlap(spark, odd_texts(), [(1, "stone light"), (2, "moon"), (3, "river, stone - garden"), (4, prose(12, 1))])


def test_benchmark_in_bounded_parts_finds_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_BLOCKS", 5)
    item = prose(25, 50)
    check_overlap(spark, [item, prose(4, 1) + " " + item, prose(90, 2)], [(7, item)])


def test_empty_benchmark_finds_nothing(spark):
    check_overlap(spark, odd_texts()[:5], [])


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, targets, capped = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weight[s] for s in names if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else rest * weight[s] / total for s in names}
        over = {s for s in names if targets[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return targets
        capped |= over


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(5 + i % 40, i), "en", "abcde"[min(i % 11, 4)], 0) for i in range(1500)]
    rows += [(2000 + i, prose(20, i), "en", s, 0) for i, s in enumerate([None, None, "zz", "É"])] + [(3000, None, None, "a", None)]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len(split(r[1]))
    want = expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * want[r.source]
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 45
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_mix_of_empty_texts_and_of_nothing(spark):
    assert mixing.mix(documents(spark, [])).count() == 0
    assert {r.taken for r in mixing.mix(documents(spark, [None, "", " "])).collect()} == {0}
