import os

import numpy as np
import pandas as pd
import pytest

from strata.llm import main_text
from strata.session import shared_root
from tests.llm.texts import prose

SCHEMA = "page_id long, url string, html string, text string"

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>no";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies</div>
<div class="ad">Buy</div><article><header><h1>A&nbsp;title &amp; more</h1></header><p><b>First
  part<p>sec<i>ond</i> &#233;t&eacute;<br>line<aside>Aside</aside><form><input name="x">Send</form>
<div class="content">Deep <div>deeper</div> text</div><section id="comments"><p>Great read!</section><footer>By me</footer></article>
<div class="sidebar">Side</div><footer>&copy; site</footer></body></html>"""


def decided(page):
    return " ".join(b.text for b in main_text._chosen(main_text.blocks(page)))


def test_article_without_the_page_around_it():
    assert decided(ARTICLE) == "A title & more First part second été line Deep deeper text"


@pytest.mark.parametrize(
    "part",
    [
        '<p class="advert">Buy</p>',
        '<p class="advert">Buy',
        '<span class="ad">Buy <span>more</span></span>',
        '<figure class="advert"><figcaption>Buy</figcaption></figure>',
        '<div class="left-sidebar">Side<div>more</div></div>',
        '<ul><li class="share-buttons">Share</ul>',
        "<div id=article-comments>Great read!</div>",
        '<div role="navigation">Home</div>',
    ],
)
def test_marked_parts_go_whatever_their_tag(part):
    assert decided(f"<article><p>Some text{part}<p>and more</article>") == "Some text and more"


@pytest.mark.parametrize(
    "name", ["search-algorithms", "social-history", "related-work", "no-sidebar", "main content", "section-header", "sharing-economy"]
)
def test_names_that_only_contain_such_a_word_stay(name):
    assert decided(f'<article><section id="{name}">Kept</section><div class="{name}">too</div></article>') == "Kept too"


def test_pages_without_article_lose_what_the_host_repeats(spark):
    top, foot = prose(9, 1), prose(12, 2)
    body = [prose(40 + i, 10 + i) for i in range(8)]
    shown = [f"<div>{top}</div><div>{b}</div><div>{foot}" for b in body]
    rows = [(i, f"https://Host.example/{i}", s, "x") for i, s in enumerate(shown)]
    rows += [(50, "https://other.example/", shown[0], "x"), (50, "https://other.example/", shown[0], "x")]
    rows += [(60 + i, "https://host.example:80/a", f"<article>{b}</article>{top}", None) for i, b in enumerate([top, top, foot])]
    rows += [(70, None, None, None), (None, "https://host.example/", "", "x"), (71, "https://x.example", "just text", None)]
    got = main_text.extract(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert [texts[i] for i in range(8)] == body
    assert texts[50] == f"{top} {body[0]} {foot}"
    assert [texts[60], texts[61], texts[62]] == [top, top, foot]
    assert (texts[70], texts[None], texts[71]) == ("", "", "just text")
    assert all(r.n_chars == len(r.text) for r in got)


def test_pages_with_an_article_are_left_to_the_repeats_too():
    page = pd.DataFrame({"page_id": [1], "url": ["https://h.example/"], "html": [ARTICLE], "page": [1], "version": [1]})
    (parsed,) = main_text._parse(iter([page]))
    row = next(parsed.itertuples())
    assert " ".join(b for b, wanted in zip(row.blocks, row.open, strict=True) if wanted) == decided(ARTICLE)
    assert "Home" in row.blocks and len(row.keys) > 0


def test_no_pages(spark):
    assert main_text.extract(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_dealt_otherwise_give_the_same(spark):
    pages = [(i, f"https://h{i % 3}.example/", f"<p>{prose(8, i % 3)}</p><p>{prose(30, 9 + i)}", None) for i in range(12)]
    frame = spark.createDataFrame(pages, SCHEMA)
    whole = sorted(map(tuple, main_text.extract(frame).collect()))
    assert sorted(map(tuple, main_text.extract(frame.repartition(5)).collect())) == whole


def test_repeats_are_judged_against_all_pages_and_across_blocks(spark):
    menu = "<p>Home</p><p>About us</p><p>Read more</p><p>Contact</p>"
    note, body = prose(9, 70), [prose(30, 71 + i) for i in range(4)]
    shown = [f"{menu}<p>{body[0]}</p>", f"{menu}<article>{body[1]}</article>"]
    shown += [f"<main><p>{note}</p><article>{b}</article></main>" for b in body[2:]]
    pages = [(i, "https://h.example/", s, None) for i, s in enumerate(shown)]
    texts = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert [texts[i] for i in range(4)] == body


def brute_force(pages):
    """Of pages without an article: compares every window of words, and every short block, with those of all other pages."""
    split = [[block.split() for block in page] for page in pages]
    words = [sum(page, []) for page in split]
    size = main_text.LONG
    windows = [{tuple(w[i : i + size]) for i in range(len(w) - size + 1)} for w in words]
    texts = []
    for number, page in enumerate(split):
        others = set().union(*(w for i, w in enumerate(windows) if i != number))
        blocks = {tuple(b) for i, p in enumerate(split) if i != number for b in p if len(b) < size}
        own = words[number]
        hits = [tuple(own[i : i + size]) in others for i in range(len(own))]
        covered = [any(hits[max(0, i - size + 1) : i + 1]) for i in range(len(own))]
        left, start = [], 0
        for block in page:
            end = start + len(block)
            inner = [any(hits[j] for j in range(max(start, i - size + 1), min(i, end - size) + 1)) for i in range(start, end)]
            if not all(covered[start:end]) and tuple(block) not in blocks:
                left += [w for w, gone in zip(block, inner, strict=True) if not gone]
            start = end
        texts.append(" ".join(left or own))
    return texts


def test_repeats_match_brute_force(spark):
    pick = np.random.default_rng(8)
    passages = [prose(n, n) for n in (3, 9, 10, 11, 14, 25, 60)]
    pages = []
    for n in range(40):
        blocks = [prose(int(pick.integers(1, 40)), 1000 + 10 * n + i, [f"w{i}" for i in range(60)]) for i in range(4)]
        for passage in pick.choice(passages, 3):
            at = int(pick.integers(4))
            blocks[at] = f"{blocks[at]} {passage}" if pick.random() < 0.5 else passage
        pages.append(blocks)
    rows = [(i, "http://h.example", "".join(f"<p>{b}</p>" for b in page), None) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert [got[i] for i in range(40)] == brute_force(pages)


def test_texts_are_stored_compressed_between_steps(spark):
    def size():
        root = shared_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    pages = [(i, "https://h.example/", f"<article>{prose(2000, i)}</article>", None) for i in range(200)]
    frame = spark.createDataFrame(pages, SCHEMA)
    before = size()
    assert main_text.extract(frame).count() == 200
    assert size() - before < sum(len(p[2]) for p in pages) / 2
