"""Document, delivery-feed and batch-replay queries against reference SQL run in DuckDB."""

import pytest

from strata.plans import batches as b
from strata.plans import documents as d
from strata.plans import feed as f
from tests.conftest import assert_same_rows

CASES = [
    (d.documents_as_features, d.DOCUMENTS_AS_FEATURES_SQL),
    (d.documents_with_schema, d.DOCUMENTS_WITH_SCHEMA_SQL),
    (d.projected_documents, d.PROJECTED_DOCUMENTS_SQL),
    (d.document_report, d.DOCUMENT_REPORT_SQL),
    (d.inferred_document_schema, d.INFERRED_DOCUMENT_SCHEMA_SQL),
    (f.header_check, f.HEADER_CHECK_SQL),
    (f.malformed_lines, f.MALFORMED_LINES_SQL),
    (f.manifest_reconciliation, f.MANIFEST_RECONCILIATION_SQL),
    (f.redelivered_files, f.REDELIVERED_FILES_SQL),
    (f.latest_customers, f.LATEST_CUSTOMERS_SQL),
    (f.customer_history, f.CUSTOMER_HISTORY_SQL),
    (b.replayed_feature_table, b.REPLAYED_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def test_one_churned_document_is_a_churned_one(spark, sf001):
    rows = d.one_churned_document(spark, sf001).collect()
    assert len(rows) == 1
    projected = {tuple(r) for r in d.projected_documents(spark, sf001).collect()}
    assert tuple(rows[0]) in projected


def test_delivery_delays_by_sender(spark, sf001):
    from tests.conftest import duck_rows, normalized

    got = normalized(
        [(r["sender_system"], r["deliveries"], r["late_deliveries"], r["max_delay_hours"])
         for r in f.delivery_delays_by_sender(spark, sf001).collect()]
    )
    assert got == normalized(duck_rows(f.DELIVERY_DELAYS_SQL, sf001))


def test_quarantine_summary(spark, sf001):
    from strata.plans import oracle_sql
    from strata.plans import subscribers

    assert_same_rows(subscribers.quarantine_summary(spark, sf001), oracle_sql.QUARANTINE_SUMMARY_SQL, sf001)
