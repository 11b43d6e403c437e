"""Slowly changing dimension (SCD Type 2) history from timestamped observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starhaul.operators.running import running
from starhaul.operators.survivors import deduplicate_by_min


def build_scd2_history(observations: DataFrame, key: str, time_col: str) -> DataFrame:
    """Collapse consecutive rows with equal attributes into one version, per ``key`` and ordered by ``time_col``.

    Each row has a ``version`` number and is valid from ``valid_from`` until ``valid_to``, when the next one
    starts. The latest is flagged ``is_current``. Timestamp ties resolve to the smallest values, nulls last.
    """
    tracked_cols = [
        name for name in observations.columns if name not in (key, time_col)
    ]
    snapshots = deduplicate_by_min(observations, [key, time_col]).select(
        key, col(time_col).alias("valid_from"), struct(*tracked_cols).alias("details")
    )
    with_previous = running(
        snapshots, ["valid_from"], by=[key], previous={"before": "details"}
    )
    changes = with_previous.filter(~col("details").eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = running(
        changes,
        ["valid_from"],
        by=[key],
        position="version",
        following={"valid_to": "valid_from"},
    )
    return versions.selectExpr(
        key,
        "int(version) AS version",
        "details.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
