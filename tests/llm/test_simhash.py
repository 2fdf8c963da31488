import random

import numpy as np
import xxhash

from strata.llm import simhash
from strata.llm.components import connected_components
from tests.llm.texts import documents, odd_texts, prose


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, most=4):
    """Smallest index reachable, by comparing all pairs."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i in range(len(codes)):
            for j in range(i):
                if label[i] != label[j] and bin(codes[i] ^ codes[j]).count("1") <= most:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_documents_link_as_by_comparing_all_pairs(spark):
    texts = odd_texts()
    pick = random.Random(8)
    for k in range(6):
        words = prose(400, 100 + k).split()
        for _ in range(8):
            words = list(words)
            words[pick.randrange(400)] = "changed"
            texts.append(" ".join(words))
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs.withColumnRenamed("lang", "fingerprint")).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == codes
    assert [rows[i].component_id for i in range(len(texts))] == components(codes)


def test_index_finds_every_link_of_crowded_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 40)
    pick = random.Random(3)
    codes = set()
    for centre in [pick.getrandbits(64) for _ in range(5)]:
        for _ in range(60):
            code = centre
            for bit in pick.sample(range(64), pick.randrange(7)):
                code ^= 1 << bit
            codes.add(code)
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    edges = simhash.similar_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint long"))
    root = {r.node: r.root for r in connected_components(edges).collect()}
    want = components(codes)
    got = [root.get(c, c) for c in signed]
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_links_within_one_group_match_all_pairs():
    draw = np.random.default_rng(1)
    codes = np.unique(draw.integers(0, 1 << 13, 700, np.uint64) << np.uint64(7))
    member, root = simhash.link(codes, 1)
    found = dict(zip(member.tolist(), root.tolist(), strict=True))
    got, want = [found.get(int(c), int(c)) for c in codes], components([int(c) for c in codes], 1)
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 600)] + [(7, 7), (900, 900), (3, 2)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 600)}


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
