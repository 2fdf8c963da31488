"""Main text of web pages: markup shows the article, a suffix array of each host shows what its pages repeat.

What stands outside articles is one stream of words per page. The host's suffix array sorts the places of these streams by
the words that follow; neighbours of different pages that begin with the same LONG words are the site's boilerplate.
Pages without an article, and what <main> holds beside one, lose it; blocks of fewer words go if another page has the same.
Text inside an article is kept whole, whatever other pages hold.

Only few places can be in a repeat. Of every LONG words, the group of GROUP words with the smallest hash is the anchor, so
that equal stretches have equal anchors. Anchors are counted first, and suffixes made only around those of several pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import Hasher, word_spans
from strata.llm.storage import stored
from strata.llm.uneven import join_uneven

LONG = 10
GROUP = 5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/a-z][^>]*>""",
    re.S | re.I,
)
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_HOLDERS = set("address article aside body div dl fieldset footer form header li main menu nav ol section table td ul".split())
_DROPPED = set("aside footer form menu nav button dialog".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ROLES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words that name a part of the page around the article.
_CHROME = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that name such a part even at the end of a longer name, as in "article-comments".
_ENDINGS = _CHROME - set("comment notice notices promotion related replies search share sharing social widget".split())
#: Words that say nothing of the content.
_LAYOUT = set(
    "area bar body bottom box buttons container col column content group inner item items left line links list main mobile outer panel primary "
    "right row secondary section site slot text top unit wrap wrapper".split()
)
_HEADERS = set("header site-header page-header main-header global-header top-header".split())


class Block(NamedTuple):
    text: str
    inside: bool  # an article or the main part
    article: bool
    dropped: bool  # menus, adverts and other parts around it


def _names_chrome(name: str) -> bool:
    words = [w for w in re.split(r"[_-]+|\d+", name) if w]
    if not words or words[0] in ("no", "has", "with", "without"):
        return False
    telling = [w for w in words if w not in _LAYOUT]
    return bool(telling) and (words[-1] in _ENDINGS or _CHROME.issuperset(telling))


def _is_chrome(attributes: str, inside: bool) -> bool:
    names = [name for m in _ROLES.findall(attributes) for name in "".join(m).lower().split()]
    return any(_names_chrome(name) or not inside and name in _HEADERS for name in names)


def blocks(page: str | None) -> list[Block]:
    """Blocks of text in page order, without scripts and styles. Menus, footers, asides, forms, adverts, notices and comments
    are marked as dropped, by their tags or by their whole class, id or role.

    A header is dropped unless an article holds it. Elements that never end are closed with their parent.
    """
    page, found, words = page or "", [], []
    holders: list[tuple[str, bool, bool, bool]] = []  # tag, inside the main part, inside an article, dropped
    end = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            found.append(Block(text, *(holders[-1][1:] if holders else (False, False, False))))
        words.clear()

    for m in _MARKUP.finditer(page):
        words.append(page[end : m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        inside, article, dropped = holders[-1][1:] if holders else (False, False, False)
        known = tag in _HOLDERS or tag in _DROPPED
        if m[2]:
            if tag not in _INLINE:
                close()
            at = next((i for i in range(len(holders) - 1, -1, -1) if holders[i][0] == tag or not known and holders[i][0] in _HOLDERS), None)
            if at is not None and holders[at][0] == tag:
                close()
                del holders[at:]
            continue
        chrome = tag in _DROPPED or tag == "header" and not inside or tag != "body" and "=" in m[4] and _is_chrome(m[4], inside)
        if tag not in _INLINE or chrome:
            close()
        if tag not in _INLINE and holders and (holders[-1][0] == "p" or tag == holders[-1][0] == "li"):
            holders.pop()  # these end where the next one begins
            inside, article, dropped = holders[-1][1:] if holders else (False, False, False)
        nested = dropped and holders[-1][0] == tag
        if tag not in _VOID and not m[4].endswith("/") and (known or chrome or nested):
            holders.append((tag, inside or tag in ("article", "main"), article or tag == "article", dropped or chrome))
    words.append(page[end:])
    close()
    return found


def _host(url: str | None) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(re.sub(r"^\w+://|[/?#:].*", "", url or "", flags=re.S).lower()))


def _mixed(columns: np.ndarray, host: np.uint64) -> np.ndarray:
    """One number for each row of numbers, which only this host has."""
    key = np.full(len(columns), host)
    for column in columns.T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key


def _windows(values: np.ndarray, size: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, size) if len(values) >= size else np.zeros((0, size), values.dtype)


class Stream:
    """The words of some blocks of a page, as numbers."""

    def __init__(self, texts: list[str], host: np.uint64):
        data = np.frombuffer("\n".join([*texts, ""]).encode().lower(), np.uint8)
        starts, ends = word_spans(data)
        self.words = Hasher(data).spans(starts, ends)
        self.bounds = np.searchsorted(starts, np.concatenate([[0], np.flatnonzero(data == 10)]))  # of the blocks
        self.suffixes = _windows(self.words, LONG)
        groups = _mixed(_windows(self.words, GROUP), host)
        around = _windows(groups, LONG - GROUP + 1)
        #: The anchor of each suffix, and for each short block what stands for all of it.
        self.anchors = (groups[np.arange(len(around)) + around.argmin(axis=1)] if len(around) else groups[:0]).view(np.int64)
        short = [self.words[a:b] if b - a < LONG else None for a, b in zip(self.bounds, self.bounds[1:], strict=False)]
        self.short = [None if s is None else int(_mixed(s[None], ~host).view(np.int64)[0]) for s in short]

    def keys(self) -> list[int]:
        return list({*self.anchors.tolist(), *self.short} - {None})


def _chosen(found: list[Block]) -> list[Block]:
    """The main part or, without one, the page; of all that is not dropped."""
    left = [b for b in found if not b.dropped]
    return [b for b in left if b.inside] or left


_PARSED = (
    "page_id long, url string, page long, version long, host long, blocks array<string>, open array<boolean>, "
    "article array<boolean>, keys array<long>"
)


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's blocks, of which those that are ``open`` may be main text, and the keys that its repeats are sought by."""
    for frame in frames:
        rows = []
        for url, text in zip(frame["url"], frame["html"], strict=True):
            found, host = blocks(text), _host(url)
            wanted = set(map(id, _chosen(found)))
            rows.append(
                (
                    host.view(np.int64),
                    [b.text for b in found],
                    [id(b) in wanted for b in found],
                    [b.article for b in found],
                    Stream([b.text for b in found if not b.article], host).keys(),
                )
            )
        made = pd.DataFrame(rows, columns=["host", "blocks", "open", "article", "keys"], index=frame.index)
        yield pd.concat([frame[["page_id", "url", "page", "version"]], made], axis=1)


def _stream(row: tuple) -> Stream:
    return Stream([t for t, article in zip(row.blocks, row.article, strict=True) if not article], np.int64(row.host).view(np.uint64))


def _suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes around shared anchors, as bytes: the host and the LONG words that each begins with. And their page."""
    for frame in frames:
        made, size = [], 0
        for row in frame.itertuples():
            stream = _stream(row)
            own = stream.suffixes[np.isin(stream.anchors, row.shared)]
            runs, first = np.unique(_runs(own, row.host), return_index=True)
            made.append((row.version, row.page, row.host, own[first], runs))
            size += len(runs)
            if size > 50_000:
                yield _suffix_rows(made)
                made, size = [], 0
        if made:
            yield _suffix_rows(made)


def _suffix_rows(made: list[tuple]) -> pd.DataFrame:
    versions, pages, hosts, suffixes, runs = zip(*made, strict=True)
    sizes = [len(r) for r in runs]
    words = np.concatenate(suffixes)
    keyed = np.column_stack([np.repeat(np.array(hosts, np.int64), sizes).view(np.uint64), words])
    width = keyed.shape[1] * 8
    data = keyed.tobytes()
    suffix = [data[at : at + width] for at in range(0, len(data), width)]
    return pd.DataFrame(
        {"version": np.repeat(versions, sizes), "page": np.repeat(pages, sizes), "suffix": suffix, "run": np.concatenate(runs)}
    )


def _runs(suffixes: np.ndarray, host: int) -> np.ndarray:
    return _mixed(suffixes, np.int64(host).view(np.uint64)).view(np.int64)


def _classes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Classes of neighbours in the sorted suffixes that begin alike, with their first and last page and their number."""
    for frame in frames:
        starts = np.flatnonzero(frame["suffix"].ne(frame["suffix"].shift()))
        sizes = np.diff(starts, append=len(frame))
        pages = frame["page"].to_numpy()  # in order within each class
        yield pd.DataFrame({"run": frame["run"].to_numpy()[starts], "low": pages[starts], "high": pages[starts + sizes - 1], "n": sizes})


def _left(row: tuple) -> str:
    """The page's text without what the host repeats; all of it if nothing is left. A block loses the runs inside it, and
    goes if runs that reach across blocks cover it."""
    if row.shared is None:
        return " ".join(t for t, wanted in zip(row.blocks, row.open, strict=True) if wanted)
    stream = _stream(row)
    shared, runs = (np.array([] if x is None else x, np.int64) for x in (row.shared, row.runs))
    hits = np.isin(_runs(stream.suffixes, row.host), runs)
    covered = np.zeros(len(stream.words), bool)
    for at in np.flatnonzero(hits):
        covered[at : at + LONG] = True
    kept, outside = [], iter(zip(stream.bounds, stream.bounds[1:], stream.short, strict=False))
    for text, article, wanted in zip(row.blocks, row.article, row.open, strict=True):
        if article:
            kept.append(text if wanted else "")
            continue
        start, end, key = next(outside)
        own = covered[start:end].copy()
        if key is not None and key in shared:
            own[:] = True
        elif not own.all():
            own[:] = False
            for at in np.flatnonzero(hits[start : max(start, end - LONG + 1)]):
                own[at : at + LONG] = True
        kept.append(" ".join(w for w, c in zip(text.split(" "), own, strict=True) if not c) if wanted else "")
    return " ".join(filter(None, kept)) or " ".join(t for t, wanted in zip(row.blocks, row.open, strict=True) if wanted)


def _finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame[["page_id", "url"]].assign(text=[_left(row) for row in frame.itertuples()])


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``.

    A NULL page counts as empty; a NULL url is a host of its own. A page that occurs twice under one id does not make its
    text repeated. Other columns are left out.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    keyed = pages.select("*", F.coalesce("page_id", F.lit(-1)).alias("page"), F.xxhash64("page_id", "url", "html").alias("version"))
    parsed = stored(keyed.mapInPandas(_parse, _PARSED))

    places = parsed.select("version", "page", F.explode("keys").alias("key"))
    shared = places.groupBy("key").agg(F.min("page").alias("low"), F.max("page").alias("high"), F.count("*").alias("n"))
    shared = stored(shared.where("low < high").select("key", "n"))
    held = join_uneven(places.select("version", "key"), shared, "key", "n", places.count())
    held = held.groupBy("version").agg(F.collect_set("key").alias("shared"))
    outside = [F.expr("filter(blocks, (b, i) -> NOT article[i])").alias("blocks"), F.expr("filter(article, a -> NOT a)").alias("article")]
    near = stored(parsed.select("version", "page", "host", *outside).join(held, "version"))

    suffixes = stored(near.mapInPandas(_suffixes, "version long, page long, suffix binary, run long"))
    array = suffixes.drop("version").repartitionByRange("suffix", "page").sortWithinPartitions("suffix", "page")
    classes = array.mapInPandas(_classes, "run long, low long, high long, n long").groupBy("run")  # of several tasks
    classes = classes.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
    repeated = stored(classes.where("low < high").select("run", "n"))
    lost = join_uneven(suffixes.select("version", "run"), repeated, "run", "n", suffixes.count())
    lost = lost.groupBy("version").agg(F.collect_set("run").alias("runs"))

    # Repeats change a page only where it may have main text outside an article: the texts of others need not be shuffled.
    touched = F.expr("exists(arrays_zip(open, article), b -> b.open AND NOT b.article)")
    judged = parsed.where(touched).join(near.select("version", "shared").dropDuplicates(["version"]), "version", "left")
    whole = parsed.where(~touched).withColumns({c: F.lit(None).cast("array<long>") for c in ("shared", "runs")})
    texts = judged.join(lost, "version", "left").unionByName(whole).mapInPandas(_finish, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
