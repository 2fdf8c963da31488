"""Benchmark decontamination: find documents that contain word windows of benchmark items.

A window of k words holds a whole block of (k + 1) // 2 words that starts at a multiple of the block's length, wherever
the window begins. So only every such block of a document is looked up in a broadcast hash set of all blocks of the
benchmark; the words around each block found are then compared with the benchmark's full windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import lower_ascii, split_words, whole_text

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BLOCKS = 1_000_000


def normal_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all characters outside ASCII."""
    return split_words(lower_ascii(whole_text(text)), SEPARATORS)


def _starts(n: Column, length: int, step: int = 1) -> Column:
    """0, step, 2 * step ... as long as ``length`` words follow."""
    return F.when(n >= length, F.sequence(F.lit(0), n - length, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _block_hash(words: str, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, start + k) for k in range(length)])


def _blocks(n_words: Column, length: int, step: int) -> Column:
    """Blocks of ``length`` words of the column ``words``, one every ``step`` words: their hashes and positions."""
    return F.transform(
        _starts(n_words, length, step),
        lambda i: F.struct(_block_hash("words", i, length).alias("block"), i.alias("start"), (i + length).alias("end")),
    )


def _windows_near(length: int) -> Column:
    """Every window of ``length`` words of the column ``near``, whose first word stands at ``first`` in its document."""
    return F.transform(
        _starts(F.size("near"), length),
        lambda i: F.struct(
            (F.col("first") + i).alias("start"),
            F.lit(length).alias("k"),
            F.array_join(F.slice("near", i + 1, length), " ").alias("gram"),
        ),
    )


def benchmark_windows(benchmark: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Distinct (item, k, gram): every window of ``window`` words, or the whole item where it is shorter."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), normal_words(F.col(text_column)).alias("w"))
    k = F.least(F.size("w"), F.lit(window))
    return (
        items.where(F.size("w") > 0)
        .select("item", "w", k.alias("k"), F.explode(F.sequence(F.lit(0), F.size("w") - k)).alias("start"))
        .select("item", "k", F.slice("w", F.col("start") + 1, F.col("k")).alias("words"))
        .distinct()
    )


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items``, sorted.

    NULL and empty texts have no words and no hits. Rows that repeat are each returned. A NULL item id never shows in
    ``items``, but its windows count as hits. Other columns of ``docs`` are left out.
    """
    grams = benchmark_windows(benchmark, window, item_column, item_text_column)
    lengths = sorted(r.k for r in grams.select("k").distinct().collect())  # at most ``window`` numbers
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(whole_text(F.col(text_column))).alias("version"),
        normal_words(F.col(text_column)).alias("words"),
    )
    counted = texts.select("id", "version", F.size("words").cast("long").alias("n_words"))
    if not lengths:
        none = F.array().cast("array<string>")
        return counted.select(F.col("id").alias(id_column), "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))

    sizes = sorted({(k + 1) // 2 for k in lengths})
    wanted = [
        grams.where(F.floor((F.col("k") + 1) / 2) == b).select(F.explode(_blocks(F.col("k"), b, 1)["block"]).alias("block"))
        for b in sizes
    ]
    blocks = wanted[0]
    for more in wanted[1:]:
        blocks = blocks.union(more)
    blocks = blocks.distinct()
    parts = -(-blocks.count() // BROADCAST_BLOCKS)

    scanned = texts.select(
        "id", "version", "words", F.inline(F.concat(*[_blocks(F.size("words"), b, b) for b in sizes]))
    )
    first = F.greatest(F.col("end") - window, F.lit(0))
    near = None
    for part in range(parts):  # one pass for every BROADCAST_BLOCKS blocks, so that the broadcast stays bounded
        some = blocks if parts == 1 else blocks.where(F.pmod("block", F.lit(parts)) == part)
        found = scanned.join(F.broadcast(some), "block", "left_semi").select(
            "id", "version", first.alias("first"), F.slice("words", first + 1, F.col("start") + window - first).alias("near")
        )
        near = found if near is None else near.union(found)

    tests = grams.select("item", F.array_join("words", " ").alias("gram"), "k")
    by_gram = tests.groupBy("gram", "k").agg(F.collect_set("item").alias("items"))
    if parts == 1:
        by_gram = F.broadcast(by_gram)  # no more windows than blocks, which were counted
    hits = near.select("id", "version", F.inline(F.concat(*[_windows_near(k) for k in lengths]))).join(by_gram, ["gram", "k"])
    spans = F.array_sort(F.collect_set(F.struct("start", "k")))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["start"] + s["k"] - F.greatest(seen["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(seen["end"], s["start"] + s["k"]).alias("end"),
        ),
    )
    found = (
        hits.groupBy("id", "version")
        .agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), covered["n"].alias("n_hit"), "items")
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    return counted.join(found, same, "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
