"""Classify region-hours as incidents using labels derived from tickets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.functions.sums import is_finite
from towerlake.functions.times import unix_minutes
from towerlake.operators.baselines import GOLD_METRICS
from towerlake.runtime import new_work_folder

_CHANGE_FEATURES = (
    "volume_change",
    "weekly_volume_change",
    "signal_change",
    "records_change",
)
FEATURES = (
    *(f"{metric.name}_robust_z" for metric in GOLD_METRICS),
    *_CHANGE_FEATURES,
    *(f"previous_{name}" for name in _CHANGE_FEATURES),
    "minutes_since_previous",
    "records_median",
)


def _log_ratio(value: str, baseline: Column | str) -> Column:
    return F.log1p(value) - F.log1p(baseline)


def with_features(scores: DataFrame) -> DataFrame:
    """Add features measuring how each scored hour and the previous one deviate from baseline.

    All windows are backward-looking, so no feature leaks future data.
    """
    weekday_window = Window.partitionBy(
        "region", "hour_of_day_utc", F.dayofweek("event_date")
    )
    trailing_window = weekday_window.orderBy("event_date").rowsBetween(-4, -1)
    weekday_volume = F.avg("total_data_volume_mb").over(trailing_window)
    changes = {
        "volume_change": _log_ratio("total_data_volume_mb", "volume_median"),
        "weekly_volume_change": _log_ratio("total_data_volume_mb", weekday_volume),
        "signal_change": F.col("average_signal_strength") - F.col("signal_median"),
        "records_change": _log_ratio("record_count", "records_median"),
    }
    region_window = Window.partitionBy("region").orderBy("event_hour_utc")
    minute = unix_minutes("event_hour_utc")
    lag_features = {
        f"previous_{name}": F.lag(name).over(region_window) for name in changes
    }
    lag_features["minutes_since_previous"] = minute - F.lag(minute).over(region_window)
    imputed = {
        name: F.when(is_finite(F.col(name)), F.col(name)).otherwise(0.0)
        for name in FEATURES
    }
    return scores.withColumns(changes).withColumns(lag_features).withColumns(imputed)


def train(
    examples: DataFrame,
    path: str | None = None,
    num_trees: int = 30,
    max_depth: int = 7,
    seed: int = 0,
) -> PipelineModel:
    """Fit a random forest on the features and ``is_incident`` label, and save it to ``path``.

    If the training data has fewer than two classes, the model always predicts a probability of 0.5.
    """
    if examples.select("is_incident").distinct().count() < 2:
        fallback = SQLTransformer(statement="SELECT *, 0.5D AS even_odds FROM __THIS__")
        stages = [
            fallback,
            VectorAssembler(inputCols=["even_odds"] * 2, outputCol="class_shares"),
        ]
    else:
        forest = RandomForestClassifier(
            probabilityCol="class_shares",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=5,
            seed=seed,
        )
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            forest,
        ]
    labelled = examples.withColumn("label", F.col("is_incident").cast("double"))
    path = path or new_work_folder(examples.sparkSession, "incident-model")
    Pipeline(stages=stages).fit(labelled).save(path)
    # Reload the model: a newly fitted forest references its SparkSession, which can't be
    # serialised for tasks once it has observed a write.
    return PipelineModel.load(path)


def with_probability(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted incident ``probability`` for each hour."""
    probability = vector_to_array(F.col("class_shares"))[1]
    return model.transform(features_df).select(
        *features_df.columns, probability.alias("probability")
    )
