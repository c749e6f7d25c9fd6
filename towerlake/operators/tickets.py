"""Compare detected anomalies with manually entered service tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label
from towerlake.functions.sums import safe_divide
from towerlake.functions.times import hours_interval
from towerlake.operators.baselines import GOLD_METRICS
from towerlake.operators.intervals import range_join

CANDIDATE_THRESHOLDS = (3, 4, 5, 6, 8, 10, 12)


def compute_ticket_coverage(hourly: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per region-hour that overlaps at least one ticket.

    Maintenance takes precedence over incidents. Tickets are ignored unless they have a region and
    end after they start.
    """
    ticket_intervals = tickets.filter("ended_at > started_at").select(
        F.trim("region").alias("region"),
        "ticket_id",
        "ticket_kind",
        (F.col("started_at") - hours_interval(1)).alias("reaches_back_to"),
        "ended_at",
    )
    region_hours = hourly.select("region", "event_hour_utc")
    maintenance_ticket_id = F.expr(
        "min(ticket_id) FILTER (WHERE ticket_kind = 'MAINTENANCE')"
    )
    disposition = first_label(
        {"MAINTENANCE": maintenance_ticket_id.isNotNull()}, "KNOWN_INCIDENT"
    )
    return (
        range_join(
            region_hours,
            ticket_intervals,
            ["region"],
            "event_hour_utc",
            "reaches_back_to",
            "ended_at",
        )
        .filter("event_hour_utc > reaches_back_to AND event_hour_utc < ended_at")
        .groupBy("region", "event_hour_utc")
        .agg(
            disposition.alias("disposition"),
            F.coalesce(maintenance_ticket_id, F.min("ticket_id")).alias("ticket_id"),
            F.count("*").alias("ticket_count"),
        )
    )


def with_disposition(scores: DataFrame, coverage: DataFrame) -> DataFrame:
    """Label each hour as MAINTENANCE, KNOWN_INCIDENT or UNEXPLAINED."""
    joined = scores.join(coverage, ["region", "event_hour_utc"], "left")
    return joined.fillna({"disposition": "UNEXPLAINED", "ticket_count": 0})


def label_incident_hours(scores: DataFrame, coverage: DataFrame) -> DataFrame:
    """Filter to hours with sufficient history and no maintenance, and add ``is_incident``."""
    return (
        with_disposition(
            scores.filter("anomaly_status <> 'INSUFFICIENT_HISTORY'"), coverage
        )
        .filter("disposition <> 'MAINTENANCE'")
        .withColumn("is_incident", F.col("disposition") == "KNOWN_INCIDENT")
    )


def evaluate_thresholds(
    labelled: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute precision and recall for all thresholds in one pass, and flag the best by F1."""
    strength = F.greatest(
        *(m.strength(F.col(f"{m.name}_robust_z")) for m in GOLD_METRICS)
    )
    confusion_counts = [
        F.expr(
            f"struct({threshold} AS threshold,"
            f" count_if(strength >= {threshold} AND is_incident) AS true_positives,"
            f" count_if(strength >= {threshold} AND NOT is_incident) AS false_positives,"
            f" count_if(strength < {threshold} AND is_incident) AS false_negatives)"
        )
        for threshold in thresholds
    ]
    tp = F.col("true_positives")
    fn = F.col("false_negatives")
    fp = F.col("false_positives")
    rank_window = Window.orderBy(F.desc("f1"), F.desc("threshold"))
    return (
        labelled.withColumn("strength", strength)
        .agg(F.array(*confusion_counts).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumns(
            {
                "alert_precision": safe_divide(tp, tp + fp, if_empty=0.0),
                "alert_recall": safe_divide(tp, tp + fn, if_empty=0.0),
                "f1": safe_divide(2 * tp, 2 * tp + fp + fn, if_empty=0.0),
            }
        )
        .withColumn("best", F.row_number().over(rank_window) == 1)
    )
