"""Learned and statistical jobs: held-out accuracy and brute-force checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from filingflow import jobs
from filingflow.plans import analyses, learned, models
from filingflow.schemas import BASIC_COLUMNS, SERVICE_COLUMNS
from tests.conftest import data_dir
from tests.rows import basic_rows, line_rows


def test_category_model_held_out_accuracy(spark):
    lines = jobs.read_raw_services(spark, data_dir("sf0.01"))
    labelled = lines.where(~learned.needs_category())
    train, test = labelled.randomSplit([0.8, 0.2], seed=7)
    model = learned.train_category_model(train)
    pred = learned.predict_category(model, test)
    accuracy = pred.agg(F.avg((F.col("filled_category") == F.col("service_category")).cast("double"))
                        ).collect()[0][0]
    majority = test.groupBy("service_category").count().agg(F.max("count")).collect()[0][0] / test.count()
    assert accuracy > 0.95 and accuracy > majority


def test_category_fill_covers_exactly_the_lines_to_fill(spark):
    base = data_dir("odd")
    raw = jobs.read_raw_services(spark, base)
    out = jobs.service_category_fill(spark, base)
    assert out.count() == raw.where(learned.needs_category()).count()
    assert out.where(~F.col("filled_category").isin("Category 1", "Category 2")).count() == 0


def _made_up_applications(spark):
    # Made-up applications: those filed with many lines get amended.
    rng = np.random.default_rng(3)
    basic, services = [], []
    for year in (2022, 2023, 2024):
        for i in range(300):
            num = f"{year}{i:05d}"
            lines = int(rng.integers(1, 20))
            amended = lines > 10
            row = {c: None for c in BASIC_COLUMNS}
            row.update(application_number=num, funding_year=str(year), form_version="Original",
                       applicant_type="School", last_modified_datetime=f"{year}-01-01T00:00:00.000")
            basic.append(row)
            if amended:
                basic.append({**row, "form_version": "Current",
                              "last_modified_datetime": f"{year}-03-01T00:00:00.000"})
            for _ in range(lines):
                services.append({**{c: None for c in SERVICE_COLUMNS}, "application_number": num,
                                 "funding_year": str(year), "form_version": "Original",
                                 "service_category": "Category 2", "quantity": "1"})
    schema_b = ", ".join(f"{c} string" for c in BASIC_COLUMNS)
    schema_s = ", ".join(f"{c} string" for c in SERVICE_COLUMNS)
    return (spark.createDataFrame(pd.DataFrame(basic)[BASIC_COLUMNS], schema_b),
            spark.createDataFrame(pd.DataFrame(services)[SERVICE_COLUMNS], schema_s))


def test_amendment_model_learns_a_planted_signal(spark):
    raw_b, raw_s = _made_up_applications(spark)
    scored = learned.amendment_risk_model(raw_b, raw_s)
    assert scored.select("funding_year").distinct().collect()[0][0] == 2024
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("amended").cast("double")))
    assert auc > 0.9


def test_amendment_model_scores_the_latest_year(spark):
    base = data_dir("sf0.01")
    out = jobs.amendment_risk_model(spark, base)
    latest = models.stg_basic(jobs.read_raw_basic(spark, base)).agg(F.max("funding_year")).collect()[0][0]
    assert {r[0] for r in out.select("funding_year").distinct().collect()} == {latest}
    ranks = sorted(r[0] for r in out.select("risk_rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_forecast_matches_least_squares(spark):
    base = data_dir("sf0.01")
    stg_b, stg_s = jobs._layers(spark, base)
    lpa = analyses.application_lines(stg_b, stg_s, ["billed_entity_state"]).where(
        F.col("funding_year").isNotNull()).toPandas()
    target = int(lpa["funding_year"].max()) + 1
    got = {r["billed_entity_state"]: r for r in jobs.application_volume_forecast(spark, base).collect()}
    for state, g in lpa.groupby("billed_entity_state", dropna=False):
        per = g.groupby("funding_year").agg(a=("line_items", "size"), l=("line_items", "sum"))
        x = per.index.to_numpy(dtype=float)
        key = None if pd.isna(state) else state
        for col, out in (("a", "applications_forecast"), ("l", "line_items_forecast")):
            y = per[col].to_numpy(dtype=float)
            want = max(np.polyval(np.polyfit(x, y, 1), target), 0.0) if len(x) > 1 else y[0]
            assert abs(got[key][out] - want) < 1e-6 * max(1.0, abs(want)), (state, col)


def test_anomaly_scores_match_brute_force(spark):
    base = data_dir("sf0.01")
    stg_b, stg_s = jobs._layers(spark, base)
    raw_b = jobs.read_raw_basic(spark, base)
    prof = learned.application_profile(stg_b, stg_s, raw_b).where(F.col("funding_year").isNotNull()).toPandas()
    feats = learned.ANOMALY_FEATURES
    z = prof.groupby("funding_year")[feats].transform(lambda s: (s - s.mean()) / s.std(ddof=0)).abs()
    prof["score"] = z.fillna(0.0).max(axis=1)
    want = dict(zip(prof["application_number"], prof["score"]))
    got = {r["application_number"]: r["anomaly_score"] for r in jobs.anomalous_applications(spark, base).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_line_features_are_those_of_the_first_filing(spark):
    basic = basic_rows(spark, [("1", "2024", "Original", "Ash", "CA"), ("1", "2024", "Current", "Ash", "CA"),
                               ("2", "2024", "Current", "Bay", "NV")])
    lines = line_rows(spark, [("1", "2024", "Original", "Category 1", "T"), ("1", "2024", "Current", "Category 1", "T"),
                              ("1", "2024", "Current", "Category 2", "T"), ("2", "2024", "Current", "Category 2", "T")])
    got = {r["application_number"]: (r["lines"], r["label"]) for r in learned.amendment_features(basic, lines).collect()}
    assert got == {"1": (1.0, 1.0), "2": (1.0, 0.0)}
