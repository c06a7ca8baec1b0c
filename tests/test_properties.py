"""Properties: score bounds and monotonicity, label order, and independence from row order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS
from fleetlens.operators import clustering, rollups, scoring
from fleetlens.operators.cleaning import clean_typed
from fleetlens.operators.motion import flagged_readings

SUMMARY = ", ".join(["VehicleID STRING", *[f"{c} BIGINT" for c in COUNT_COLUMNS], "Total_Records BIGINT"])
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

counts = st.tuples(*[st.integers(0, 50) for _ in COUNT_COLUMNS], st.integers(0, 60))


@SLOW
@given(rows=st.lists(counts, min_size=1, max_size=8), which=st.integers(0, 4))
def test_score_bounds_and_extra_flag_never_raises(spark, rows, which):
    data = [(f"V{i}", *r[:5], max(r[5], sum(r[:5]))) for i, r in enumerate(rows)]
    # One more flag on an existing reading: that count rises, the record count does not.
    more = [(v, *[c + (1 if j == which else 0) for j, c in enumerate(cs)], total) for v, *cs, total in data]
    base = {r["VehicleID"]: r["Safety_Score"] for r in scoring.score_safety(spark.createDataFrame(data, SUMMARY)).collect()}
    bumped = {r["VehicleID"]: r["Safety_Score"] for r in scoring.score_safety(spark.createDataFrame(more, SUMMARY)).collect()}
    assert all(0.0 <= s <= 100.0 for s in base.values())
    assert all(bumped[v] <= base[v] for v in base)


@SLOW
@given(scores=st.lists(st.integers(0, 10000).map(lambda x: x / 100.0), min_size=2, max_size=12))
def test_risk_labels_are_monotone_in_score(spark, scores):
    df = spark.createDataFrame([(f"V{i}", s) for i, s in enumerate(scores)], "VehicleID STRING, Safety_Score DOUBLE")
    out = sorted((r["Safety_Score"], r["Risk_Cluster"]) for r in clustering.risk_buckets(df).collect())
    clusters_in_order = [c for _, c in out]
    assert clusters_in_order == sorted(clusters_in_order)
    assert max(clusters_in_order) + 1 == min(3, len(set(scores)))


@SLOW
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_rollups_ignore_row_order_and_partitioning(spark, seed, parts):
    import random

    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 4, 23, 50)
    # Made-up readings for the test around a midnight, with tied times.
    rows = [
        (i, f"V{rnd.randint(0, 2)}", base + dt.timedelta(seconds=rnd.randint(0, 1200)), float(rnd.randint(0, 120)), float(rnd.randint(500, 6000)))
        for i in range(80)
    ]
    schema = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE"
    a = spark.createDataFrame(rows, schema)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    b = spark.createDataFrame(shuffled, schema).repartition(parts)
    da = rollups.safety_daily(flagged_readings(clean_typed(a)))
    db = rollups.safety_daily(flagged_readings(clean_typed(b)))
    assert sorted(map(tuple, da.collect())) == sorted(map(tuple, db.collect()))
    total = da.agg(F.sum("Records")).first()[0]
    assert total == len(rows)


def test_readings_are_shuffled_once(spark, data_dir):
    from fleetlens.plans import safety

    df = safety.safety_daily(spark, f"{data_dir}/sf0.001")
    flagged = safety.flag_events(spark, f"{data_dir}/sf0.001")
    flagged.collect()
    text = spark._jvm.PythonSQLUtils.explainString(flagged._jdf.queryExecution(), "formatted")
    plan = text.split("== Initial Plan ==")[0]
    assert plan.count("Scan parquet ") == 1
    assert "ReusedExchange" in plan
    # The readings shuffle is keyed by vehicle and time bucket, so a hot vehicle spans many tasks.
    import re

    assert re.search(r"hashpartitioning\(VehicleID#\d+, _seq_bucket#\d+", text)
    assert df.count() > 0
