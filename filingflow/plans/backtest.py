"""How well amendment risk, learned from earlier years, ranks the applications of a year that it has not seen."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.sequences import with_neighbours
from filingflow.plans.learned import KEY, amendment_features, train_amendment_model
from filingflow.plans.models import ORIGINAL
from filingflow.sources.tables import stored


def held_out_scores(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """Risk score and outcome of every first filing that has an earlier year to learn from.

    Each year has a model of its own, trained on all earlier years. Returns ``funding_year``, ``application_number``, ``score`` and
    ``amended`` (0 or 1). Only what the Original version and its line items say is used.
    """
    filed = raw_b.where(F.col("form_version") == ORIGINAL).select(*KEY).distinct()
    data = stored(amendment_features(raw_b, raw_s).join(filed, KEY, "left_semi"), "risk-examples")
    out = None
    for year in sorted(r["year"] for r in data.select("year").distinct().collect())[1:]:
        model = train_amendment_model(data.where(F.col("year") < year))
        scored = model.transform(data.where(F.col("year") == year)).select(
            F.col("year").alias("funding_year"), "application_number", vector_to_array("probability")[1].alias("score"), F.col("label").cast("int").alias("amended"))
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        out = data.limit(0).select(F.col("year").alias("funding_year"), "application_number", F.lit(0.0).alias("score"), F.lit(0).alias("amended"))
    return out


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Per year: examples, amended ones, the area under the ROC curve and the lift of the top tenth.

    ``auc`` is the chance that an amended example scores above one that isn't, ties counting half; it follows from the mean ranks of equal scores. Ranks are
    counted over the whole table in order, so no year meets in one task.
    """
    order = [F.desc("score"), F.asc("application_number")]
    placed = with_neighbours(scores, ["funding_year"], order, [], positions=True)
    top = F.col("position") <= F.ceil(F.col("group_rows") / 10)
    alike = placed.groupBy("funding_year", "score").agg(
        F.count("*").alias("n"), F.sum("amended").alias("hits"), F.max("position").alias("last"), F.max("group_rows").alias("rows"),
        F.count_if(top).alias("top"), F.sum(F.when(top, F.col("amended")).otherwise(0)).alias("top_hits"))
    below = F.col("rows") - F.col("last") + (F.col("n") + 1) / 2  # mean rank from the lowest score
    years = alike.groupBy("funding_year").agg(
        F.sum("n").alias("applications"), F.sum("hits").alias("amended"), F.sum(below * F.col("hits")).alias("ranks"),
        F.sum("top").alias("top"), F.sum("top_hits").alias("top_hits"))
    hits, rest = F.col("amended"), F.col("applications") - F.col("amended")
    return years.select(
        "funding_year", "applications", "amended",
        F.when((hits > 0) & (rest > 0), (F.col("ranks") - hits * (hits + 1) / 2) / F.nullif(hits * rest, F.lit(0))).alias("auc"),
        F.when(hits > 0, (F.col("top_hits") / F.col("top")) / F.nullif(hits / F.col("applications"), F.lit(0.0))).alias("lift_top_decile"))
