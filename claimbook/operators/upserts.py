"""Upsert logic that merges stored rows and updates into one row per operator.

Both functions keep the maximum row per key, so they are order-independent and idempotent: a late-arriving
row never overwrites a newer one, and reprocessing a batch is safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, collect_list, flatten, struct

from claimbook.operators.ranking import first_per_key


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep each operator's latest snapshot, breaking ties by highest row count, and union its active dates."""
    operators = snapshots.groupBy("reg_ans").agg(
        F.max(struct("latest_date", "row_count", "ytd_total")).alias("latest"),
        array_distinct(flatten(collect_list("active_dates"))).alias("active_dates"),
    )
    return operators.select("reg_ans", "latest.*", "active_dates")


def latest_listings(listings: DataFrame) -> DataFrame:
    """Keep each operator's listing with the highest ``line_no``. Null line numbers rank lowest."""
    return first_per_key(listings, "reg_ans", ["line_no"], last=True)
