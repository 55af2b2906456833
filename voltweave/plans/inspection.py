"""Inspect a DataFrame's optimised logical plan and statistics."""

from pyspark.sql import DataFrame

_ROW_BYTES = 8
_ROW_WISE_PLAN_NODES = {"Project", "Filter"}
_SCAN_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "DataSourceV2ScanRelation",
    "HiveTableRelation",
}


def _optimised_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(_optimised_plan(df).stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Repeated rows take almost no room in a file, so rows are counted unless the plan rules them out.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(df) > threshold:
        return False
    return (
        _optimised_plan(df).distinctKeys().nonEmpty()
        or df.count() * _ROW_BYTES <= threshold
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a single table scan with only projections and filters."""
    node = _optimised_plan(df)
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    return node.nodeName() in _SCAN_PLAN_NODES
