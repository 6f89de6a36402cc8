"""A naive Bayes classifier whose model is a DataFrame, trained by aggregation and scored with a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultwright.functions.sql import exprs
from vaultwright.operators.joins import join_metadata, look_up, with_group_totals
from vaultwright.sources.scratch import checkpoint

# Every item gets an empty-string feature holding the prior, so items with no features are still labelled.
_EXPLODE_FEATURES_SQL = "explode(array_union(features, array(''))) AS feature"


def train(
    examples: DataFrame, balanced: bool = False, smoothing: float = 0.05
) -> DataFrame:
    """Train on rows of a ``label`` and a ``features`` array; return ``feature``, ``label`` and ``weight``.

    Each label's feature distribution is interpolated with the overall one (Jelinek-Mercer smoothing).
    A feature never seen with a label then has zero weight, which keeps the model sparse.
    ``balanced`` uses a uniform prior, regardless of how many examples each label has.
    """
    counts = checkpoint(
        examples.selectExpr("label", _EXPLODE_FEATURES_SQL)
        .groupBy("label", "feature")
        .agg(expr("count(*) AS together"))
    )
    label_aggregates = (
        "sum(together) AS of_label",
        "sum(IF(feature = '', together, 0)) AS examples",
    )
    lift = "(together / of_label) / (of_feature / overall)"
    log_prior = "0" if balanced else "ln(examples)"
    return (
        with_group_totals(counts, ["feature"], "sum(together) AS of_feature")
        .transform(
            look_up, counts.groupBy("label").agg(*exprs(*label_aggregates)), ["label"]
        )
        .withColumn("overall", counts.selectExpr("sum(together)").scalar())
        .selectExpr(
            "feature",
            "label",
            f"IF(feature = '', {log_prior}, log1p({(1 - smoothing) / smoothing}D * {lift})) AS weight",
        )
    )


def predict(model: DataFrame, items: DataFrame) -> DataFrame:
    """Predict a ``label`` and ``confidence`` for each unique ``item`` from its ``features``."""
    # Round scores to nine decimal places so that floating-point summation order cannot break ties.
    scores = (
        join_metadata(
            items.selectExpr("item", _EXPLODE_FEATURES_SQL), model, ["feature"]
        )
        .groupBy("item", "label")
        .agg(expr("round(sum(weight), 9) AS score"))
    )
    return (
        scores.selectExpr(
            "*", "exp(score - max(score) OVER (PARTITION BY item)) AS odds"
        )
        .groupBy("item")
        .agg(
            *exprs(
                "max(struct(score, label)).label AS label",
                "round(1 / sum(odds), 6) AS confidence",
            )
        )
    )
