"""Learned and statistical jobs: amendment risk, category filling, forecasts and anomaly scores.

Models are Spark ML pipelines (JVM-side, trained by distributed passes over
the data); statistics are grouped aggregates. Nothing is collected to the
driver but model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.dedup import keep_first_per_key
from filingflow.operators.sequences import with_neighbours
from filingflow.plans.analyses import application_lines
from filingflow.plans.models import CURRENT, ORIGINAL, latest_year
from filingflow.plans.reports import CATEGORY_ONE, CATEGORY_TWO
from filingflow.schemas import APPLICATION_YEAR_KEY, SERVICE_COLUMNS

KEY = APPLICATION_YEAR_KEY

# Service category ------------------------------------------------------------

CATEGORY_TEXT = ["service_type", "function", "unit"]


def _line_text():
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in CATEGORY_TEXT])


def train_category_model(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Multinomial naive Bayes over hashed words of the line's type, function and unit.

    One distributed pass counts words per category, so training cost grows
    linearly with the lines and a dominant category needs no special care.
    """
    stages = [
        StringIndexer(inputCol="service_category", outputCol="label"),
        RegexTokenizer(inputCol="__text", outputCol="__words", pattern=r"\W+"),
        HashingTF(inputCol="__words", outputCol="features", numFeatures=features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(labelled.withColumn("__text", _line_text()))


def predict_category(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Adds ``filled_category`` and its ``confidence`` to ``lines``."""
    labels = model.stages[0].labels
    scored = model.transform(lines.withColumn("__text", _line_text()).withColumn(
        "service_category", F.coalesce(F.col("service_category"), F.lit(""))))
    back = IndexToString(inputCol="prediction", outputCol="filled_category", labels=labels)
    out = back.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def needs_category(c: str = "service_category"):
    """Missing or malformed: anything but exactly 'Category 1' or 'Category 2'."""
    return F.col(c).isNull() | ~F.col(c).isin(CATEGORY_ONE, CATEGORY_TWO)


def service_category_fill(raw_s: DataFrame) -> DataFrame:
    """Lines whose category is missing or malformed, with the category learned from line text."""
    labelled = raw_s.where(~needs_category())
    model = train_category_model(labelled)
    todo = raw_s.where(needs_category()).select(*SERVICE_COLUMNS)
    filled = predict_category(model, todo.withColumnRenamed("service_category", "__orig")
                              .withColumn("service_category", F.col("__orig")))
    return filled.select(*[F.col("__orig").alias(c) if c == "service_category" else F.col(c)
                           for c in SERVICE_COLUMNS], "filled_category", "confidence")


# Amendment risk --------------------------------------------------------------

def amendment_features(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """One row per raw (number, year) pair: what its first filing looked like, and the outcome.

    Features come from the first version (Original if any, else the earliest
    modified) and that version's line items, so a later amendment cannot leak
    into them. ``amended`` is true when the pair has both an Original and a
    Current row.
    """
    rows = raw_b.where(F.col("application_number").isNotNull()
                       & F.col("funding_year").try_cast("int").isNotNull())
    outcome = rows.groupBy(*KEY).agg(
        F.coalesce(F.max(F.col("form_version") == ORIGINAL) & F.max(F.col("form_version") == CURRENT),
                   F.lit(False)).alias("amended"))
    first = keep_first_per_key(rows, KEY, [
        F.when(F.col("form_version") == ORIGINAL, 0).otherwise(1),
        F.col("last_modified_datetime").asc_nulls_last(), F.col("form_version").asc_nulls_last()])
    lines = (raw_s.groupBy(*KEY, F.col("form_version").alias("__version")).agg(
                      F.count(F.lit(1)).alias("lines"),
                      F.count_distinct("service_type").alias("service_types"),
                      F.count_if(F.col("service_category") == CATEGORY_ONE).alias("c1_lines"),
                      F.count_if(F.col("service_category") == CATEGORY_TWO).alias("c2_lines"),
                      F.sum(F.col("quantity").try_cast("double")).alias("quantity")))
    created = F.col("created_datetime").try_cast("timestamp_ntz")
    feats = first.select(
        *KEY, F.col("form_version").alias("__first"), F.col("funding_year").try_cast("int").alias("year"),
        F.coalesce("applicant_type", F.lit("?")).alias("applicant_type"),
        F.coalesce("organization_type", F.lit("?")).alias("organization_type"),
        F.coalesce("form_status", F.lit("?")).alias("form_status"),
        F.coalesce(F.col("number_of_eligible_entities").try_cast("double"), F.lit(0.0)).alias("eligible"),
        F.col("rfp_identifier").isNotNull().cast("double").alias("has_rfp"),
        F.coalesce(F.month(created), F.lit(0)).cast("double").alias("created_month"),
        F.coalesce(F.length("category_one_description"), F.lit(0)).cast("double").alias("description_len"))
    own = [feats[k] == lines[k] for k in KEY] + [feats["__first"].eqNullSafe(lines["__version"])]
    j = feats.join(lines, own, "left").drop(*[lines[k] for k in KEY]).join(outcome, KEY)
    return j.select(*KEY, "year", "applicant_type", "organization_type", "form_status", "eligible",
                    "has_rfp", "created_month", "description_len",
                    *[F.coalesce(c, F.lit(0)).cast("double").alias(c)
                      for c in ("lines", "service_types", "c1_lines", "c2_lines", "quantity")],
                    F.col("amended").cast("double").alias("label"))


NUMERIC_FEATURES = ["eligible", "has_rfp", "created_month", "description_len", "lines",
                    "service_types", "c1_lines", "c2_lines", "quantity"]


def train_amendment_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on the first filing's shape, status and applicant's kind."""
    stages = [
        StringIndexer(inputCols=["applicant_type", "organization_type", "form_status"],
                      outputCols=["__at", "__ot", "__fs"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["__at", "__ot", "__fs"], outputCols=["__at_v", "__ot_v", "__fs_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["__at_v", "__ot_v", "__fs_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ]
    return Pipeline(stages=stages).fit(train)


def amendment_risk_model(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """Train on years before the latest, score the latest year's applications.

    Output: application_number, funding_year, risk_score (probability of an
    amendment), risk_rank within the year (1 = riskiest), amended (whether it
    has been amended so far).
    """
    data = amendment_features(raw_b, raw_s).cache()
    latest = data.agg(F.max("year")).scalar()
    model = train_amendment_model(data.where(F.col("year") < latest))
    scored = model.transform(data.where(F.col("year") == latest))
    score = vector_to_array("probability")[1]
    out = scored.select("application_number", F.col("year").alias("funding_year"),
                        score.alias("risk_score"), (F.col("label") == 1.0).alias("amended"))
    order = [F.col("risk_score").desc(), F.col("application_number").asc()]
    return with_neighbours(out, ["funding_year"], order, [], positions=True).select(
        "application_number", "funding_year", "risk_score", F.col("position").alias("risk_rank"), "amended")


# Forecast --------------------------------------------------------------------

def _trend(n, sx, sy, sxx, sxy, x):
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    return F.greatest(intercept + slope * x, F.lit(0.0))


def application_volume_forecast(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Next year's staged applications and line items per state, from a least-squares yearly trend.

    The fit is closed-form from five grouped sums per state, so it is one
    aggregate however many years or applications there are. Years in which a
    state filed nothing are not points of its history.
    """
    lpa = application_lines(stg_b, stg_s, ["billed_entity_state"]).where(
        F.col("funding_year").isNotNull())
    per = lpa.groupBy("billed_entity_state", "funding_year").agg(
        F.count(F.lit(1)).cast("double").alias("a"), F.sum("line_items").cast("double").alias("l"))
    x = F.col("funding_year").cast("double")
    fit = per.groupBy("billed_entity_state").agg(
        F.count(F.lit(1)).alias("history_years"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
        F.sum("a").alias("sa"), F.sum(x * F.col("a")).alias("sxa"),
        F.sum("l").alias("sl"), F.sum(x * F.col("l")).alias("sxl"),
        F.max_by(F.struct("a", "l"), "funding_year").alias("last"))
    target = latest_year(stg_b) + 1
    n = F.col("history_years").cast("double")
    return fit.select(
        "billed_entity_state", target.alias("forecast_year"), "history_years",
        F.col("last.a").cast("long").alias("last_applications"),
        _trend(n, F.col("sx"), F.col("sa"), F.col("sxx"), F.col("sxa"), target.cast("double"))
        .alias("applications_forecast"),
        F.col("last.l").cast("long").alias("last_line_items"),
        _trend(n, F.col("sx"), F.col("sl"), F.col("sxx"), F.col("sxl"), target.cast("double"))
        .alias("line_items_forecast"))


# Anomalies -------------------------------------------------------------------

ANOMALY_FEATURES = ["line_items", "service_types", "total_quantity", "category_two_share", "versions"]
ANOMALY_Z = 3.0


def application_profile(stg_b: DataFrame, stg_s: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Per staged application: line items, distinct service types, total quantity, Category 2 share, versions."""
    per_key = stg_s.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("service_type").alias("service_types"),
        F.coalesce(F.sum(F.col("quantity").try_cast("double")), F.lit(0.0)).alias("total_quantity"),
        F.count_if(F.col("service_category") == CATEGORY_TWO).alias("__c2"))
    versions = (raw_b.where(F.col("funding_year").try_cast("int").isNotNull())
                     .groupBy("application_number",
                              F.col("funding_year").try_cast("int").alias("funding_year"))
                     .agg(F.count(F.lit(1)).alias("versions")))
    j = (stg_b.select(*KEY).join(per_key, KEY, "left").join(versions, KEY, "left"))
    return j.select(*KEY,
                    F.coalesce("line_items", F.lit(0)).cast("double").alias("line_items"),
                    F.coalesce("service_types", F.lit(0)).cast("double").alias("service_types"),
                    F.coalesce("total_quantity", F.lit(0.0)).alias("total_quantity"),
                    F.coalesce(F.col("__c2") / F.col("line_items"), F.lit(0.0)).alias("category_two_share"),
                    F.coalesce("versions", F.lit(1)).cast("double").alias("versions"))


def anomalous_applications(stg_b: DataFrame, stg_s: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Score each staged application by its largest per-year z-score over five features.

    ``anomaly_score`` is the largest |z|; ``is_anomalous`` marks scores above
    3. Year means and deviations are one grouped aggregate joined back.
    """
    prof = application_profile(stg_b, stg_s, raw_b).where(F.col("funding_year").isNotNull())
    stats = prof.groupBy("funding_year").agg(
        *[F.avg(c).alias(f"__m_{c}") for c in ANOMALY_FEATURES],
        *[F.stddev_pop(c).alias(f"__s_{c}") for c in ANOMALY_FEATURES])
    j = prof.join(stats, "funding_year")
    zs = [F.when(F.col(f"__s_{c}") > 0, F.abs(F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}"))
           .otherwise(F.lit(0.0)) for c in ANOMALY_FEATURES]
    score = F.greatest(*zs)
    out = j.select("application_number", "funding_year", *ANOMALY_FEATURES, score.alias("anomaly_score"))
    return out.withColumn("is_anomalous", F.col("anomaly_score") > ANOMALY_Z)
