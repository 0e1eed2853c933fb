"""Status reporting and outage detection for the hourly polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, struct, when

from spinledger.operators.ordered import PRECEDING_ROWS, running_sum, with_running
from spinledger.sources.responses import decode_play_responses, has_failed

POLL_ORDER = ("fetched_at", "batch_id")


def response_status(responses: DataFrame) -> DataFrame:
    """Return the status of each poll: ``ok``, ``empty``, ``error`` or ``malformed``."""
    item_count = coalesce(array_size("entries"), lit(0)).cast("long")
    return (
        decode_play_responses(responses)
        .select(
            "batch_id",
            "user_id",
            "status",
            item_count.alias("item_count"),
            "error_status",
        )
        .distinct()
    )


def outages(responses: DataFrame) -> DataFrame:
    """Group each listener's consecutive failed polls into outages, with their recovery times."""
    failed = col("failed")
    fetched_at = col("fetched_at")
    polls = (
        decode_play_responses(responses)
        .select("user_id", *POLL_ORDER, has_failed().alias("failed"))
        .distinct()
    )
    # Gaps and islands: consecutive failures and the next success share a count of prior successes.
    with_success_counts = with_running(
        polls,
        ["user_id"],
        POLL_ORDER,
        successes=running_sum((~failed).cast("long"), PRECEDING_ROWS),
    )
    poll_groups = with_success_counts.groupBy("user_id", "successes").agg(
        F.min(when(failed, struct(*POLL_ORDER))).alias("first"),
        F.max(when(failed, fetched_at)).alias("last_failed_at"),
        count_if(failed).alias("failed_polls"),
        F.max(when(~failed, fetched_at)).alias("recovered_at"),
    )
    return poll_groups.filter(col("failed_polls") > 0).select(
        "user_id",
        col("first.batch_id").alias("first_batch_id"),
        col("first.fetched_at").alias("started_at"),
        "last_failed_at",
        "failed_polls",
        "recovered_at",
    )
