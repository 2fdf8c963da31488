"""Conforming raw rows to the curated schema, validating them and setting rejects apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import cast_to, fill_blank
from strata.spec import TableSpec


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values and column order are unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def bind_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename the source columns, bound by position, to the spec's layer names."""
    if len(df.columns) < len(spec.columns):
        raise ValueError(f"expected {len(spec.columns)} columns, got {len(df.columns)}")
    by_pos = sorted(spec.columns, key=lambda c: c.position)
    return df.select([F.col(f"`{df.columns[c.position - 1]}`").alias(c.target_name) for c in by_pos])


def stored_partition_value(c: Column | str) -> Column:
    """A partition value as it reads back from storage: an empty string becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


def conform_schema(df: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Select the spec's columns in layer order (partition columns last), blank-filled and cast to curated types.

    ``df`` carries the layer (lower-case) names; its ``keep`` columns come first, unchanged. Nothing is filtered.
    """
    cols = [F.col(f"`{name}`") for name in keep or []]
    for c in spec.layered:
        src = F.col(f"`{c.target_name}`")
        if c.blank_default is not None:
            src = fill_blank(src, c.blank_default)
        cols.append(cast_to(src, c.curated_type).alias(c.target_name))
    return df.select(cols)


def validity(spec: TableSpec) -> Column:
    """Row predicate of the spec's rules on conformed columns: not-null columns present, minimums met."""
    cond = F.lit(True)
    for c in spec.columns:
        if c.not_null:
            cond = cond & F.col(c.target_name).isNotNull()
        if c.min_value is not None:
            # Named once, so that the cast of the column is not repeated in the filter.
            cond = cond & F.coalesce(F.col(c.target_name) >= F.lit(c.min_value), F.lit(False))
    return cond


def validate_rows(df: DataFrame, spec: TableSpec, enabled: bool = True) -> DataFrame:
    """Keep conformed rows that satisfy the spec's rules; with ``enabled=False`` keep everything."""
    return df.filter(validity(spec)) if enabled else df


def curate(df: DataFrame, spec: TableSpec, validate: bool = True) -> DataFrame:
    """Landing rows (layer names) to curated rows: blank-fill, cast, then validate."""
    return validate_rows(conform_schema(df, spec), spec, validate)


def conform_raw(raw: DataFrame, spec: TableSpec, validate: bool = True) -> DataFrame:
    """Raw rows, bound by position, straight to curated rows."""
    return curate(bind_to_spec(raw, spec), spec, validate)


def rejection_reason(spec: TableSpec) -> Column:
    """First rule a layer-named, still-textual row breaks, or NULL if it breaks none.

    Rules in order: a not-null column is NULL (``<name>_null``); then for each column with a minimum, it is NULL
    (``<name>_missing``), does not cast (``<name>_unparseable``) or is below the minimum (``<name>_negative`` for a
    minimum of 0, ``<name>_below_min`` otherwise).
    """
    reason = None

    def add(cond: Column, label: str):
        nonlocal reason
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))

    for c in spec.columns:
        if c.not_null:
            add(F.col(c.target_name).isNull(), f"{c.target_name}_null")
    for c in spec.columns:
        if c.min_value is None:
            continue
        text = F.col(c.target_name)
        value = cast_to(text, c.curated_type)
        add(text.isNull(), f"{c.target_name}_missing")
        add(value.isNull(), f"{c.target_name}_unparseable")
        add(value < F.lit(c.min_value), f"{c.target_name}_negative" if c.min_value == 0 else f"{c.target_name}_below_min")
    return reason if reason is not None else F.lit(None).cast("string")


def split_rejects(landing: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split layer-named text rows into (kept curated rows, rejected text rows with a ``reason`` column).

    Both sides are plain filters of one tagged projection, so no row is lost or counted twice.
    """
    tagged = landing.select(*[F.col(n) for n in spec.target_names], rejection_reason(spec).alias("reason"))
    kept = conform_schema(tagged.filter(F.col("reason").isNull()), spec)
    rejected = tagged.filter(F.col("reason").isNotNull())
    return kept, rejected
