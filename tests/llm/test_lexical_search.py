import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import lexical_search
from strata.session import new_scratch_dir
from tests.llm.texts import documents, odd_texts, prose

WORDS = [f"w{i}" for i in range(400)] + ["Été", "the", "of"] * 150


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in rows]
    total = sum(c.total() for _, c in counted)
    held = sum(bool(c) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, query in queries:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * held // max(1, total)
            own = [(math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))), c[t]) for t in terms(query) if c[t]]
            score = sum(w * (1000000000 * tf // (1000 * tf + 12 * m)) for w, tf in own)
            if score:
                scores.append((-score, i is None, i or 0))
        found += [(item, rank + 1, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def texts():
    long = [prose(3 + n * 7 % 90, n, WORDS) for n in range(900)]
    return [*odd_texts(), *long, *[long[5]] * 60, prose(9000, 7, WORDS), "w1 " * 70000]


@pytest.mark.parametrize("parts", [1, 5])
def test_best_documents_match_brute_force(spark, texts, parts):
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id in (3, 20)")).union(docs.where("doc_id = 21").selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    queries = [(n, prose(12, n + 5000, WORDS)) for n in range(25)] + [(30, texts[18]), (31, "w1 w1 THE"), (32, None), (33, "..."), (None, "w2"), (33, "été")]
    index = lexical_search.build_index(docs.repartition(parts), new_scratch_dir(spark, "index-test"))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in lexical_search.search(index, asked, 10).collect()]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(got, key=repr) == brute_force(rows, queries, 10)


def test_blocks_that_cannot_matter_stay_packed():
    lengths = np.full(4000, 50)
    lengths[:10] = 5
    documents = np.arange(4000)
    keys = np.concatenate([np.full(4000, 1), np.full(10, 2), np.full(10, 2)])
    rows = lexical_search._lists(keys, np.concatenate([documents, documents[:10], documents[:10]]), lengths)
    statistics = lexical_search._Statistics(4000, int(lengths.sum()), {1: 3000, 2: 10})
    norms = statistics.norms(lengths)
    lists = [
        lexical_search._List({name: rows[name][i].as_py() for name in ("heads", "data")}, statistics.weights[i + 1], norms, statistics)
        for i in range(2)
    ]
    found, scores = lexical_search._best([(x, 1) for x in lists], 4000, 5, int(lists[0].bound) + 1)
    assert found.tolist() == list(range(10)) and len(set(scores.tolist())) == 1
    assert len(lists[0].heads) == 32 and list(lists[0].blocks) == [0]


def test_nothing_to_search(spark):
    index = lexical_search.build_index(documents(spark, []), new_scratch_dir(spark, "index-test"))
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(index, asked).count() == 0
    index = lexical_search.build_index(documents(spark, [None, "a"]), new_scratch_dir(spark, "index-test"))
    assert lexical_search.search(index, asked.limit(0)).count() == 0
