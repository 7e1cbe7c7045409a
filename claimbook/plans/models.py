"""Jobs that train a model on warehouse data and apply it to every operator."""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimbook.logs import log_rows
from claimbook.models import anomalies, forecast, modality, peers
from claimbook.sources.inputs import Folders, read_input, read_warehouse

log = logging.getLogger(__name__)


def expense_forecast(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Forecast each operator's latest-quarter spend from earlier quarters, alongside the actual value.

    The previous quarter's spend is included as a naive baseline.
    """
    forecasts = forecast.forecast_latest(read_input(spark, data_dir, "fact_expenses"))
    log_rows(
        log,
        logging.INFO,
        "Median relative error",
        forecast.compute_median_errors(forecasts),
    )
    return forecasts


def modality_classifier(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Predict each operator's modality from its account mix, to impute missing values.

    Operators whose id ends in 0 or 5 form the 'test' split, whose labels are held out from training.
    """
    predictions = modality.predict_modality(*read_warehouse(spark, data_dir))
    log_rows(
        log,
        logging.INFO,
        "Held-out accuracy",
        modality.compute_test_accuracy(predictions),
    )
    return predictions


def operator_peer_clusters(
    spark: SparkSession, data_dir: Folders, groups: int = peers.NUM_CLUSTERS
) -> DataFrame:
    """Cluster operators by account mix into peer groups, a fairer benchmark than the whole market."""
    return peers.cluster_operators(read_input(spark, data_dir, "fact_expenses"), groups)


def filing_anomaly_model(
    spark: SparkSession,
    data_dir: Folders,
    review_score: float = anomalies.REVIEW_THRESHOLD,
) -> DataFrame:
    """Compute an anomaly score for each quarterly filing, to catch errors that rule-based checks miss.

    The score is based on robust z-scores for spend, account mix, reversals, line count
    and unreconciled parent accounts. ``main_signal`` names the feature to investigate first.
    """
    return anomalies.score_filings(*read_warehouse(spark, data_dir), review_score)
