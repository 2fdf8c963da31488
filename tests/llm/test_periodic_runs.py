import hashlib
import random

import pytest

from strata.llm import periodic_runs
from strata.llm.suffix_tree import CommonPrefixes, SuffixTree
from tests.llm.texts import documents, odd_texts, prose


def brute_force(words, shortest):
    """Every maximal run: each period in turn, keeping the smallest one of each stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= shortest:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_match_brute_force(shortest):
    pick = random.Random(shortest)
    for size in [0, 1, 2, 3, 11, 12, 13, *range(20, 140)]:
        words = [bytes([pick.choice(b"abcd"[: 1 + size % 4])]) for _ in range(size)]
        if size % 3:
            at = pick.randrange(size)
            words[at:] = [words[at + (i - at) % (1 + size % 7)] if at + (i - at) % (1 + size % 7) < size else b"z" for i in range(at, size)]
        assert periodic_runs.find_runs(words, shortest) == brute_force(words, shortest)


def test_common_prefixes_of_all_suffixes():
    pick = random.Random(3)
    text = [pick.randint(1, 2) for _ in range(60)]
    shared = CommonPrefixes(*SuffixTree(text).tour())
    for a in range(60):
        for b in range(a + 1, 61):
            want = next(k for k in range(61) if b + k == 60 or text[a + k] != text[b + k])
            assert shared.lengths([a], [b]) == [want]


def test_report_of_odd_and_repetitive_texts(spark):
    phrase = prose(7, 30)
    texts = [*odd_texts(), f"{prose(5, 31)} {phrase}\t{phrase}\n{phrase} {prose(9, 32)}", " ".join(["ha"] * 5000), prose(20000, 33)]
    docs = documents(spark, texts)
    rows = periodic_runs.report(docs.union(docs.where("doc_id = 8")).selectExpr("*", "1 AS runs", "2 AS collapsed")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = brute_force(words, 12) if len(words) < 4000 else [(0, 5000, 1)] if words[0] == b"ha" else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), start, length, period)
        assert r.exponent_milli == (1000 * length // period if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(left).hexdigest()


def test_no_documents(spark):
    assert periodic_runs.report(documents(spark, [])).count() == 0
