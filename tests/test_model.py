"""The churn classifier: split sizes against reference SQL, held-out quality, and scores checked by brute force."""

from strata.plans import model
from strata.plans import oracle_sql as q
from tests.conftest import duck_rows

_ELIGIBLE = (
    f"SELECT * FROM ({q.FEATURE_ROWS_SQL}) WHERE seniorcitizen IS NOT NULL AND tenure IS NOT NULL "
    "AND monthlycharges IS NOT NULL AND NOT isnan(monthlycharges) AND totalcharges IS NOT NULL "
    "AND NOT isnan(totalcharges)"
)


def _brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_split_sizes_and_quality(spark, sf0001):
    row = model.trained_model_quality(spark, sf0001).first()
    want = duck_rows(
        "SELECT count(*) FILTER (WHERE NOT coalesce(regexp_matches(customerid, '[78]$'), false)), "
        f"count(*) FILTER (WHERE coalesce(regexp_matches(customerid, '[78]$'), false)) FROM ({_ELIGIBLE})",
        sf0001,
    )[0]
    assert (row["train_rows"], row["test_rows"]) == want
    assert row["test_auc"] >= 0.75


def test_scores_cover_eligible_rows_and_rank_held_out_rows(spark, sf0001):
    scored = model.churn_risk_scores(spark, sf0001).collect()
    assert len(scored) == duck_rows(f"SELECT count(*) FROM ({_ELIGIBLE})", sf0001)[0][0]
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    held_out = [(r["score"], r["label"]) for r in scored if r["customerid"] and r["customerid"][-1] in "78"]
    assert _brute_force_auc(held_out) >= 0.75


def test_identical_inputs_get_identical_scores(spark, sf0001):
    from pyspark.sql import functions as F

    from strata.operators import model as m
    from strata.plans.common import feature_rows

    from pyspark.ml import PipelineModel

    rows = m.eligible(feature_rows(spark, sf0001))
    _, path = model.train_and_store(spark, rows)
    scored = m.score(PipelineModel.load(path), rows.unionAll(rows))
    inputs = m.NUMERIC_INPUTS + [m.CATEGORY]
    spread = scored.groupBy(*inputs).agg(F.countDistinct("score").alias("n")).filter("n > 1")
    assert spread.count() == 0


def test_eligible_rows_cast_each_input_once(spark):
    from strata.functions.casts import cast_double
    from strata.operators import model as m

    texts = [("1",) * 4, ("1", None, "1", "1"), ("1", "1", "NaN", "1"), ("1", "1", "1", "x"), ("inf",) * 4]
    rows = spark.createDataFrame(texts, m.REQUIRED)
    kept = m.eligible(rows.select([cast_double(c).alias(c) for c in m.REQUIRED]))
    assert sorted(r["tenure"] for r in kept.collect()) == [1.0, float("inf")]
    plan = kept._jdf.queryExecution().optimizedPlan().toString().lower()
    condition = next(line for line in plan.splitlines() if "filter" in line)
    assert condition.count("rlike") == len(m.REQUIRED)
