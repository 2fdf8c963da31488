"""Declarative table specs.

A :class:`TableSpec` says how a delimited source table binds, what each column is called in each layer, its types,
blank defaults, validation rules and feature encoding. Operators read the spec; none of them names a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    source_name: str
    target_name: str
    avro_type: str | None
    curated_type: str
    is_partition: bool = False
    not_null: bool = False
    min_value: int | None = None
    blank_default: str | None = None
    flag_value: str | None = None
    feature_name: str | None = None

    @property
    def feature_type(self) -> str:
        """Type of the column in the feature table: encoded flags are int, others keep the curated type."""
        return "int" if self.flag_value is not None else self.curated_type


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(sorted(self.columns, key=lambda c: c.position)))

    # -- raw layer: header names in binding order
    @property
    def source_names(self) -> list[str]:
        return [c.source_name for c in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.source_names])

    # -- landing and curated layers: lower-case names, partition columns last
    @property
    def layered(self) -> list[ColumnSpec]:
        return [c for c in self.columns if not c.is_partition] + [c for c in self.columns if c.is_partition]

    @property
    def target_names(self) -> list[str]:
        return [c.target_name for c in self.layered]

    @property
    def partition_names(self) -> list[str]:
        return [c.target_name for c in self.columns if c.is_partition]

    @property
    def curated_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.target_name, SPARK_TYPES[c.curated_type], True) for c in self.layered])

    @property
    def landing_string_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.target_name, T.StringType(), True) for c in self.layered])

    # -- feature layer: spec order, partition columns last
    @property
    def feature_columns(self) -> list[ColumnSpec]:
        feats = [c for c in self.columns if c.feature_name]
        return [c for c in feats if not c.is_partition] + [c for c in feats if c.is_partition]

    @property
    def feature_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.feature_name, SPARK_TYPES[c.feature_type], True) for c in self.feature_columns]
        )

    @property
    def feature_names(self) -> list[str]:
        return [c.feature_name for c in self.feature_columns]

    def column(self, target_name: str) -> ColumnSpec:
        for c in self.columns:
            if c.target_name == target_name:
                return c
        raise KeyError(target_name)


def spec_from_table(spec_rows: DataFrame, table_name: str) -> TableSpec:
    """Build a :class:`TableSpec` from a column-spec table (one row per source column)."""
    rows = (
        spec_rows.filter(spec_rows.table_name == table_name)
        .dropDuplicates(["table_name", "position"])
        .collect()
    )
    if not rows:
        raise ValueError(f"no column spec for table {table_name!r}")
    cols = []
    for r in rows:
        d = r.asDict()
        min_value = d.get("min_value")
        cols.append(
            ColumnSpec(
                position=int(d["position"]),
                source_name=d["source_name"],
                target_name=d["target_name"],
                avro_type=d.get("avro_type"),
                curated_type=d["curated_type"],
                is_partition=bool(d["is_partition"]),
                not_null=bool(d["not_null"]),
                min_value=None if min_value is None else int(min_value),
                blank_default=d.get("blank_default"),
                flag_value=d.get("flag_value"),
                feature_name=d.get("feature_name"),
            )
        )
    return TableSpec(table_name, tuple(cols))
