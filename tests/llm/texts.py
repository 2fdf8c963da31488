"""Small corpora that the tests make up: odd rows, copies, and random prose over few words."""

import random

WORDS = "the of and river stone light quiet garden Paper écrit über Straße x1 42 moon".split()
DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed, words=WORDS):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def odd_texts():
    line = prose(12, 1)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "a b c d e",
        line,
        line,
        "\n".join([line, prose(8, 2), line, "", line + "\r"]),
        " ".join(["again"] * 40),
        "A|B # $5 & <tag> %% ** " + prose(30, 3),
        prose(3000, 4),
        prose(30, 5) + " " + prose(30, 5),
        "\U0001f600 ÀÉ " + prose(15, 6),
    ]


def documents(spark, texts, sources=("b", "a", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)
