"""Subscriber queries against reference SQL run in DuckDB over the same tables."""

import pytest

from strata.plans import oracle_sql as q
from strata.plans import subscribers as s
from tests.conftest import assert_same_rows

CASES = [
    (s.lowercased, q.LOWERCASED_SQL),
    (s.tenure_and_senior_as_int, q.TENURE_AND_SENIOR_AS_INT_SQL),
    (s.charges_as_double, q.CHARGES_AS_DOUBLE_SQL),
    (s.blank_filled_total_charges, q.BLANK_FILLED_TOTAL_CHARGES_SQL),
    (s.encoded_flags, q.ENCODED_FLAGS_SQL),
    (s.conformed, q.CONFORMED_SQL),
    (s.validated, q.VALIDATED_SQL),
    (s.projected_features, q.PROJECTED_FEATURES_SQL),
    (s.conformed_from_spec, q.VALIDATED_SQL),
    (s.raw_row_count, q.RAW_ROW_COUNT_SQL),
    (s.churned_feature_rows, q.CHURNED_FEATURE_ROWS_SQL),
    (s.churned_via_sql, q.CHURNED_SELECTION_ORACLE_SQL),
    (s.raw_column_profile, q.RAW_COLUMN_PROFILE_SQL),
    (s.duplicate_customer_ids, q.DUPLICATE_CUSTOMER_IDS_SQL),
    (s.flag_variants, q.FLAG_VARIANTS_SQL),
    (s.cast_failures, q.CAST_FAILURES_SQL),
    (s.feature_summary_by_contract, q.FEATURE_SUMMARY_BY_CONTRACT_SQL),
    (s.churn_rate_by_segment, q.CHURN_RATE_BY_SEGMENT_SQL),
    (s.churn_rate_by_tenure_band, q.CHURN_RATE_BY_TENURE_BAND_SQL),
    (s.survival_by_contract, q.SURVIVAL_BY_CONTRACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    from tests.conftest import duck_rows

    exact = {
        r[0]: (r[1], r[2])
        for r in duck_rows('SELECT Contract, count(*), count(DISTINCT customerID) FROM churn_feed GROUP BY 1', sf001)
    }
    got = s.approx_distinct_customers(spark, sf001).collect()
    assert {r["Contract"] for r in got} == set(exact)
    for r in got:
        rows, distinct = exact[r["Contract"]]
        assert r["rows"] == rows
        assert abs(r["distinct_customers"] - distinct) <= 0.05 * max(distinct, 1)


def test_approx_quantiles_within_two_percent(spark, sf001):
    import math

    from tests.conftest import duck_rows

    values = {}
    for contract, v in duck_rows(
        f"SELECT contract, monthlycharges FROM ({q.FEATURE_ROWS_SQL}) "
        "WHERE monthlycharges IS NOT NULL AND NOT isnan(monthlycharges)",
        sf001,
    ):
        values.setdefault(contract, []).append(v)
    for r in s.approx_charge_quantiles(spark, sf001).collect():
        vals = sorted(values.get(r["contract"], []))
        assert r["count"] == len(vals)
        previous = -math.inf
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            if not vals:
                assert r[name] is None
                continue
            exact = vals[max(0, math.ceil(p * len(vals)) - 1)]
            assert abs(r[name] - exact) <= 0.02 * abs(exact)
            assert r[name] >= previous
            previous = r[name]


def test_heavy_customer_ids_against_exact_shares(spark, sf001):
    from tests.conftest import duck_rows

    total = duck_rows("SELECT count(*) FROM churn_feed", sf001)[0][0]
    shares = {k: n / total for k, n in duck_rows(
        "SELECT customerID, count(*) FROM churn_feed WHERE customerID IS NOT NULL GROUP BY 1", sf001)}
    got = {r["customerID"]: r["share"] for r in s.heavy_customer_ids(spark, sf001).collect()}
    assert {k for k, v in shares.items() if v >= 0.01} <= set(got)
    assert all(shares[k] >= 0.005 and abs(v - shares[k]) <= 0.01 * shares[k] for k, v in got.items())
    assert "KA-HOUSE-0001" in got


def test_kept_and_rejected_rows_add_up_to_the_input(spark, odd_dir):
    from strata.churn import CUSTOMERS
    from strata.jobs import landing_rows
    from strata.operators.conform import split_rejects

    raw = spark.read.parquet(f"{odd_dir}/churn_feed.parquet")
    kept, rejected = split_rejects(landing_rows(raw, CUSTOMERS), CUSTOMERS)
    assert kept.count() + rejected.count() == raw.count()
    assert kept.count() == s.validated(spark, odd_dir).count()
