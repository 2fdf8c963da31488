import math
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from strata.llm import context_tree
from tests.llm.texts import documents, odd_texts, prose


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_word_model_matches_brute_force_however_few_words_are_sent(spark, monkeypatch):
    texts = odd_texts() + ["never seen words here", odd_texts()[5]]
    docs = documents(spark, texts)
    learnt = [i for i in range(len(texts)) if i % 3] + [5]
    seen = Counter(w for i in learnt for w in [*tokens(texts[i]), None])
    total, distinct = sum(seen.values()), len(seen)
    scores = []
    for sent in (1 << 23, 12):
        monkeypatch.setattr(context_tree, "SENT", sent)
        rows = context_tree.score(docs.union(docs.where("doc_id = 5")), F.expr("doc_id % 3 > 0")).collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            own = [*tokens(texts[r.doc_id]), None]
            assert (r.n_tokens, r.train_tokens) == (len(own), total)
            assert r.n_known == sum(w in seen for w in own)
            assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own))
        scores.append([r.score for r in sorted(rows, key=lambda r: r.doc_id)])
    assert scores[0] == pytest.approx(scores[1])


def sequence_probability(zeros, ones):
    chance, a, b = 1.0, 0, 0
    for bit in [0] * zeros + [1] * ones:
        chance *= ((b if bit else a) + 0.5) / (a + b + 1)
        a, b = a + (not bit), b + bit
    return chance


def tally(counts, context, choice):
    """How often the byte, known up to ``choice`` (level, prefix), went on with a zero or a one after ``context``."""
    level, prefix = choice
    zeros = ones = 0
    for (seen, byte), n in counts.items():
        if seen[: len(context)] == context and byte >> (8 - level) == prefix:
            bit = byte >> (7 - level) & 1
            zeros, ones = zeros + n * (not bit), ones + n * bit
    return zeros, ones


def weighted(counts, context, choice):
    """Plain recursion over the context tree for one binary choice of a byte."""
    seen = tally(counts, context, choice)
    own = sequence_probability(*seen)
    if len(context) == context_tree.DEPTH or not any(seen):
        return own
    return (own + math.prod(weighted(counts, context + (c,), choice) for c in {s[len(context)] for s, _ in counts})) / 2


def chance_of_one(counts, seen, choice, depth=0):
    """Mix of all depths from ``depth`` on; below the longest known context, that one's own estimate stands."""
    zeros, ones = tally(counts, seen[:depth], choice)
    own = (ones + 0.5) / (zeros + ones + 1)
    if depth == context_tree.DEPTH or not any(tally(counts, seen[: depth + 1], choice)):
        return own
    share = sequence_probability(zeros, ones) / 2 / weighted(counts, seen[:depth], choice)
    return share * own + (1 - share) * chance_of_one(counts, seen, choice, depth + 1)


def place(seen, byte):
    return int.from_bytes(bytes([*seen, byte]))


COUNTS = {((1, 2, 3, 1, 1), 97): 4, ((1, 2, 4, 1, 1), 98): 2, ((1, 5, 3, 2, 1), 97): 3, ((6, 2, 3, 1, 2), 32): 5}
COUNTS |= {((1, 2, 3, 1, 2), 98): 1, ((1, 2, 3, 7, 1), 98): 2}


def scored_cells(spark, cells):
    rows = spark.createDataFrame([(place(*c), n) for c, n in cells.items()], "key long, n long")
    rows = rows.repartition(3, F.shiftright("key", 8 * (context_tree.DEPTH - context_tree.ROOT + 1)))
    return {r.key: r.score for r in context_tree.cell_scores(rows).collect()}


def test_tree_matches_plain_recursion(spark):
    new = [((1, 2, 4, 1, 1), 97), ((1, 2, 9, 9, 9), 97), ((7, 7, 7, 7, 7), 200), ((6, 2, 3, 1, 2), 98)]
    scores = scored_cells(spark, COUNTS | dict.fromkeys(new, 0))
    for seen, byte in [*COUNTS, *new]:
        want = 0
        for level in range(8):
            one = chance_of_one(COUNTS, seen, (level, byte >> (8 - level)))
            want += math.log10(one if byte >> (7 - level) & 1 else 1 - one)
        assert scores[place(seen, byte)] == pytest.approx(want, abs=1e-6)


def test_seen_cells_get_the_ratio_of_weighted_sequence_probabilities(spark):
    scores = scored_cells(spark, COUNTS)
    for seen, byte in COUNTS:
        later = Counter(COUNTS)
        later[seen, byte] += 1
        steps = [(level, byte >> (8 - level)) for level in range(8)]
        want = sum(math.log10(weighted(later, (), s) / weighted(COUNTS, (), s)) for s in steps)
        assert scores[place(seen, byte)] == pytest.approx(want, abs=1e-6)


def test_probabilities_of_all_bytes_sum_to_one(spark):
    for seen in [(1, 2, 3, 1, 1), (1, 2, 9, 9, 9)]:
        scores = scored_cells(spark, {(seen, byte): 0 for byte in range(256)} | COUNTS)
        assert sum(10 ** scores[place(seen, byte)] for byte in range(256)) == pytest.approx(1)


def test_familiar_text_codes_shorter_than_random_letters(spark):
    odd = " ".join("".join(x) for x in list(product("qxzj", repeat=4))[:100])
    docs = documents(spark, [prose(400, 1), odd, prose(3000, 2)])
    rows = {r.doc_id: r.bits_per_byte for r in context_tree.score(docs, F.col("doc_id") == 2).collect()}
    assert rows[0] < 2 < rows[1]


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    empty = documents(spark, [])
    assert context_tree.score(empty, F.lit(True)).count() == 0
    assert context_tree.score(documents(spark, ["a b", None]), F.lit(False)).count() == 2
