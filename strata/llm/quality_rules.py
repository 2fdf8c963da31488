"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import split_words, whole_text

REPEAT_WINDOW = 5

#: Common function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au de du en est et la le les par pour que qui sur un une "
    "al con del el es las los no para por se su y"
).split()


class Rule(NamedTuple):
    """A document of ``from_words`` or more passes when ``low <= metric <= high``; :func:`ratios` has the metrics."""

    metric: str
    low: float
    high: float
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", 0.0, 0.25),
    Rule("stop_word_share", 0.02, 1.0, from_words=20),
    Rule("duplicate_line_share", 0.0, 0.5),
)


def ratios() -> dict[str, Column]:
    """The ratios that rules may name, over the counts of :func:`count_text`. Empty texts count as one word, one line."""
    n_words, n_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "stop_word_share": F.col("n_stop_words") / n_words,
        "duplicate_line_share": F.col("n_dup_lines") / n_lines,
    }


def _placed_windows(windows: Column) -> Column:
    """Window hashes with their positions, sorted so that equal windows are neighbours; empty where none repeats."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed).otherwise(F.slice(placed, 1, 0))


def _repeated_starts(placed: str) -> Column:
    """Positions, in text order, of the windows that have an equal neighbour in the column ``placed``."""
    twice = F.transform(
        placed,
        lambda x, j: F.when(
            (x["h"] == F.when(j > 0, F.get(placed, j - 1)["h"])) | (x["h"] == F.get(placed, j + 1)["h"]), x["i"]
        ),
    )
    return F.array_sort(F.array_compact(twice))


def _words_covered(starts: str) -> Column:
    """Words covered by the windows that begin at ``starts``, each counted once."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda seen, i: F.struct(
            (seen["n"] + F.least(F.lit(REPEAT_WINDOW), i - seen["last"])).alias("n"), i.alias("last")
        ),
        lambda seen: seen["n"],
    )


def count_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the counts that the rules are made of.

    Words are split at ASCII white space. A NULL text counts as empty. Other columns of ``docs`` are left out.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    last = F.size("words") - REPEAT_WINDOW
    windows = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    parts = (
        docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
        .select("id", "text", split_words(text).alias("words"), lines.alias("lines"))
        .select("*", windows.alias("windows"))
        .select("*", _placed_windows(F.col("windows")).alias("placed"))
        .select("*", _repeated_starts("placed").alias("repeated"))
    )
    return parts.select(
        F.col("id").alias(id_column),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _words_covered("repeated").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def judge(counts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds the ratios, ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``kept``."""
    measured = ratios()
    verdicts = [(F.col("n_words") < r.from_words) | measured[r.metric].between(r.low, r.high) for r in rules]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = ~failed
    for verdict in verdicts:
        kept = kept & verdict
    return counts.select("*", *[c.alias(n) for n, c in measured.items()], failed.alias("base_failed"), kept.alias("kept"))
