import random
import re

from strata.llm import personal_data as pd
from tests.llm.texts import documents, odd_texts, prose

# All of this personal data is made up.
CARD, SPACED = "4111111111111111", "4111 1111 1111-1111"


def plain(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0:
            found.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [("phone", *m.span()) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def samples():
    pick = random.Random(4)
    items = ["ann.b@mail.example.com", "10.20.30.40", CARD, SPACED, "+1 (555) 123-4567", 'token = "a1b2c3d4e5f6a7b8c9d0"', "page 42", "1.2.3", "version 3.0"]
    return [prose(6, i) + " " + pick.choice(items) + " " + prose(6, i + 99) for i in range(120)]


def test_exact_spans_match_the_plain_patterns():
    pick = random.Random(9)
    texts = ["".join(pick.choice("0123456789" * 2 + " .-+()@ab@é_%\n") for _ in range(60)) for _ in range(3000)]
    pieces = ["a@b.c", "@", "1.2.3.4", "255.0.0.256", CARD, "+12 34567890", "+", " ", "-", "x@y@z.w", ".", "é"]
    texts += ["".join(pick.choice(pieces) for _ in range(12)) for _ in range(2000)] + samples() + ["9" * 50_000, "@" * 50_000]
    for text in texts[:-2]:
        assert pd.exact_spans(text) == plain(text), text
    assert pd.exact_spans(texts[-1]) == pd.exact_spans(texts[-2]) == []


def test_field_learns_the_kinds_and_adds_what_the_patterns_miss():
    weights = pd.train(samples())
    hits = 0
    for i in range(20):
        secret = f"9f8e7d{i:02}6c5b4a39281706f5"
        text = f'{prose(5, i)} password: {secret} {prose(5, i + 1)} on page 12'
        hits += any(k == "secret" and text[a:b] == secret for k, a, b in pd.all_spans(text, weights)[1])
        assert len(pd.all_spans(text, weights)[1]) <= 1
        assert pd.all_spans(f"{prose(8, i)} in 1999, 20 of {i} trees", weights)[1] == []
    assert hits >= 18


def test_all_spans_of_whole_tables(spark):
    texts = odd_texts() + samples() + [prose(9000, 3) + " end " + CARD]
    weights = pd.train(samples())
    rows = pd.find(documents(spark, texts).withColumnRenamed("lang", "spans"), weights).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.exact] == plain(texts[r.doc_id] or "")
        assert set(r.exact) <= set(r.spans)
    clean = {r.doc_id: r.text for r in pd.redact(documents(spark, texts), weights).collect()}
    assert clean[len(texts) - 1].endswith(" end <CARD>") and clean[0] is None
    assert not any(plain(t or "") for t in clean.values())


def test_odd_addresses_and_secrets_without_digits(spark):
    zeros = "0" * 5000
    text = f"{zeros}1.2.3.{zeros}9 and {zeros}.0.0.256"
    assert [(k, text[a:b]) for k, a, b in pd.exact_spans(text) if k == "ip"] == [("ip", f"{zeros}1.2.3.{zeros}9")]
    weights = pd.train(samples() + [f"{prose(4, i)} password={w}staple{w} {prose(4, i)}" for i, w in enumerate(["correcthorse", "battery", "blue"] * 5)])
    text = f"{prose(5, 1)} password=correcthorsebattery {prose(5, 2)}"
    assert [(k, text[a:b]) for k, a, b in pd.all_spans(text, weights)[1]] == [("secret", "correcthorsebattery")]
    docs = documents(spark, [None, "", zeros, text, text, "no such thing " * 300_000]).selectExpr("*", "1 AS original")
    assert [r.text for r in pd.redact(docs, weights).orderBy("doc_id").collect()][3].split(" ")[5] == "password=<SECRET>"


def test_sample_draws_from_long_texts_too(spark):
    texts = [prose(50_000, 1) + " 12 " + prose(10, 2), "7", "7", None, "nothing"]
    found = pd.training_texts(documents(spark, texts))
    assert any(" 12 " in t for t in found) and found.count("7") == 1 and max(map(len, found)) <= pd.PASSAGE
