"""Rank contracts for audit using unsupervised anomaly detection.

A contract's score is the Mahalanobis distance of its signals from the mean, which accounts for correlations between
signals: a long duration is normal for an expensive project but anomalous for a cheap one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    avg,
    col,
    count,
    datediff,
    element_at,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from outlay.functions.numbers import is_finite, ratio, to_double
from outlay.operators.joins import skew_safe_lookup
from outlay.operators.ordered import running_sum, scan_in_order
from outlay.operators.shaping import alias_columns
from outlay.plans.details import attach_details
from outlay.plans.published import load_published_contracts, filter_known_contractor
from outlay.registry import query
from outlay.sources.tables import read_table
from outlay.sources.workspace import checkpoint, checkpoint_with_metrics

AUDIT_INPUT_COLUMNS = (
    "contract_id",
    "region",
    "category",
    "contractor",
    "budget",
    "amount_paid",
    "progress",
    "start_date",
    "completion_date",
)
# Added to the diagonal of the correlation matrix to keep it invertible with constant or duplicate signals.
SHRINKAGE = 0.05
# Standard deviation floor, so that scaling does not amplify rounding noise in an effectively constant signal.
MIN_SPREAD = 1e-6

_OUTPUT_COLUMNS = ("contract_id", "region", "category", "contractor", "budget")


def _build_signals() -> dict[str, Column]:
    """Build the signal expressions, null for missing inputs. Log and asinh keep outliers from dominating the scale."""
    budget = col("budget")
    paid = col("amount_paid")
    progress = col("progress") / 100
    duration_days = datediff("completion_date", "start_date")
    leave_one_out_mean = try_divide(
        col("contractor_sum") - col("log_budget"), col("contractor_count") - 1
    )
    return {
        "price_for_category": col("log_budget") - col("category_mean"),
        "price_for_contractor": col("log_budget") - leave_one_out_mean,
        "price_against_ceiling": log(ratio(budget, col("approved_budget"))),
        "cost_lines_against_budget": asinh(ratio(col("component_cost"), budget) - 1),
        # A published 0 may represent a missing value, so only compute the gap when both values are nonzero.
        "payments_against_progress": when(
            (paid != 0) & (progress != 0), asinh(ratio(paid, budget) - progress)
        ),
        "progress": asinh(progress),
        "duration": asinh(duration_days / 30),
        "contractor_volume": log("contractor_count"),
    }


def _with_peer_stats(contracts: DataFrame) -> DataFrame:
    contracts = checkpoint(
        contracts.withColumn("log_budget", log(to_double(col("budget"))))
    )
    category_stats = contracts.groupBy("category").agg(
        avg("log_budget").alias("category_mean")
    )
    contractor_stats = (
        filter_known_contractor(contracts)
        .groupBy("contractor")
        .agg(
            F.sum("log_budget").alias("contractor_sum"),
            count("*").alias("contractor_count"),
        )
    )
    return skew_safe_lookup(
        skew_safe_lookup(contracts, category_stats, ["category"]),
        contractor_stats,
        ["contractor"],
    )


def _compute_z_scores(contracts: DataFrame, signals: dict[str, Column]) -> DataFrame:
    """Standardize each signal to a z-score. Null and non-finite values are imputed as 0 (the mean)."""
    finite_signals = {
        name: when(is_finite(signal), signal) for name, signal in signals.items()
    }
    signals_df, stats = checkpoint_with_metrics(
        contracts.select(*_OUTPUT_COLUMNS, *alias_columns(finite_signals)),
        **{f"mean_{name}": zeroifnull(avg(name)) for name in signals},
        **{
            f"spread_{name}": greatest(stddev_pop(name), lit(MIN_SPREAD))
            for name in signals
        },
    )
    return signals_df.withColumns(
        {
            name: zeroifnull(
                (col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
            )
            for name in signals
        }
    )


def _mahalanobis_contributions(
    z_scores: DataFrame, signal_names: list[str]
) -> list[Column]:
    """Return each signal's additive contribution to the squared Mahalanobis distance."""
    mean_products = array(
        *[zeroifnull(avg(col(a) * col(b))) for a in signal_names for b in signal_names]
    )
    correlation_matrix = np.array(z_scores.agg(mean_products).first()[0]).reshape(
        len(signal_names), -1
    )
    precision_matrix = np.linalg.inv(
        correlation_matrix + SHRINKAGE * np.eye(len(signal_names))
    )
    return [
        col(name)
        * sum(
            weight * col(other)
            for other, weight in zip(signal_names, weights, strict=True)
        )
        for name, weights in zip(signal_names, precision_matrix.tolist(), strict=True)
    ]


def score_contracts(contracts: DataFrame, details: DataFrame) -> DataFrame:
    """Return each contract with its anomaly ``score``, 1-based ``audit_rank`` and top contributing signal."""
    enriched_df = attach_details(contracts, details).select(
        *AUDIT_INPUT_COLUMNS, "approved_budget", "component_cost"
    )
    signals = _build_signals()
    z_scores = _compute_z_scores(_with_peer_stats(enriched_df), signals)
    squared_distance = sum(col("parts")[i] for i in range(len(signals)))
    top_signal_position = array_position("parts", array_max("parts")).cast("int")
    scored_df = z_scores.withColumn(
        "parts", array(*_mahalanobis_contributions(z_scores, list(signals)))
    ).select(
        *_OUTPUT_COLUMNS,
        F.round(sqrt(greatest(squared_distance, lit(0.0))), 6).alias("score"),
        element_at(lit(list(signals)), top_signal_position).alias("main_reason"),
    )
    sortable_df = scored_df.withColumn("negated", -col("score"))
    return scan_in_order(
        sortable_df, [], ["negated", "contract_id"], audit_rank=running_sum(lit(1))
    ).drop("negated")


@query
def unusual_contract_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contracts for audit by anomalies in price, payments, progress, duration and contractor."""
    contracts = load_published_contracts(spark, data_dir, *AUDIT_INPUT_COLUMNS)
    return score_contracts(contracts, read_table(spark, data_dir, "contract_details"))
