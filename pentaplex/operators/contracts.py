"""Record-contract checks applied before publishing: required fields and enum symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaplex.functions.domain import FAILURE_REASONS, SERVERS, STATUSES

# Required fields of a download status record, in check order.
STATUS_REQUIRED = ["user_id", "riot_id", "server", "status", "ts"]


def enforce_status_contract(status_log: DataFrame) -> DataFrame:
    """Per distinct seq: the first contract failure as reason, null when accepted.

    Keeps every column so accepted rows can be published and rejects written apart.
    """
    reason = None
    for field in STATUS_REQUIRED:
        cond = F.col(field).isNull()
        reason = F.when(cond, f"missing:{field}") if reason is None else reason.when(cond, f"missing:{field}")
    reason = (reason.when(~F.col("server").isin(SERVERS), "symbol:server")
              .when(~F.col("status").isin(STATUSES), "symbol:status")
              .when(F.col("failure_reason").isNotNull() & ~F.col("failure_reason").isin(FAILURE_REASONS),
                    "symbol:failure_reason"))
    return status_log.dropDuplicates(["seq"]).withColumn("reason", reason)
