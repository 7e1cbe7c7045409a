"""Logging rows without ever bringing more than a handful to the application's process."""

import logging

from pyspark.sql import DataFrame


def log_rows(
    log: logging.Logger, level: int, label: str, rows: DataFrame, count: int = 20
) -> None:
    """Log up to ``count`` of the rows, one line each. Nothing is computed if that level is off."""
    if not log.isEnabledFor(level):
        return
    for row in rows.take(count):
        log.log(
            level,
            "%s: %s",
            label,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
