"""Timeliness of operator filings.

A delivery is the set of lines for one operator and date that share a receipt timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, datediff, last_day, to_date

from claimbook.functions.dates import iso_date, quarter_start
from claimbook.functions.text import trimmed
from claimbook.operators.columns import with_columns_evaluated_once

DEADLINE_DAYS = 45


def compute_timeliness(
    lines: DataFrame, deadline_days: int = DEADLINE_DAYS
) -> DataFrame:
    """Summarize deliveries per operator and quarter, including the days from quarter end to the first delivery."""
    # A delivery's lines share these three fields, so aggregate first and parse them once per delivery.
    deliveries = lines.groupBy("reg_ans", "data_str", "received_at").agg(
        count("*").alias("lines")
    )
    filings = (
        with_columns_evaluated_once(
            deliveries,
            reg_ans=trimmed("reg_ans"),
            quarter_start=quarter_start(iso_date("data_str")),
        )
        .dropna(subset=["reg_ans", "quarter_start"])
        .groupBy("reg_ans", "quarter_start")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    quarter_end = last_day(add_months("quarter_start", 2))
    days_to_file = datediff(to_date("first_received"), quarter_end)
    return filings.withColumns(
        {"days_after_quarter": days_to_file, "is_late": days_to_file > deadline_days}
    )
