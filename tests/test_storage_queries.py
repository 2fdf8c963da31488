"""Stored tables read back: sinks, sources, catalog declarations and layer jobs, against reference SQL."""

import pytest

from strata.plans import batches as b
from strata.plans import oracle_sql as q
from strata.plans import storage as s
from tests.conftest import assert_same_rows

CASES = [
    (s.all_tables_promoted, s.ALL_TABLES_PROMOTED_SQL),
    (s.text_table_round_trip, s.RAW_ROWS_SQL),
    (s.scanned_text_table, s.RAW_ROWS_SQL),
    (s.promoted_landing, s.LANDING_ROWS_SQL),
    (s.landing_with_declared_types, s.LANDING_WITH_DECLARED_TYPES_SQL),
    (s.layer_differences, s.LAYER_DIFFERENCES_SQL),
    (s.parquet_round_trip, s.CURATED_ROWS_SQL),
    (s.promoted_curated, s.CURATED_ROWS_SQL),
    (s.quarantined_rows, s.QUARANTINED_ROWS_SQL),
    (s.built_features, s.FEATURE_TABLE_SQL),
    (s.exported_features, s.FEATURE_TABLE_SQL),
    (s.loaded_feature_documents, s.LOADED_FEATURE_DOCUMENTS_SQL),
    (s.batch_csv_round_trip, s.BATCH_FEATURE_ROWS_SQL),
    (s.documents_round_trip, s.BATCH_FEATURE_ROWS_SQL),
    (s.reconciled_document_load, s.RECONCILED_DOCUMENT_LOAD_SQL),
    (s.first_then_last_batch, b.FIRST_THEN_LAST_BATCH_SQL),
    (s.declared_text_columns, s.DECLARED_TEXT_COLUMNS_SQL),
    (s.declared_parquet_columns, s.DECLARED_PARQUET_COLUMNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize(
    "query,sql",
    [(s.promoted_landing, s.LANDING_ROWS_SQL), (s.built_features, s.FEATURE_TABLE_SQL)],
    ids=["promoted_landing", "built_features"],
)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)
