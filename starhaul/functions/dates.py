"""Date and timestamp helpers. Order timestamps are timezone-naive, so nothing here uses the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    hour,
    make_dt_interval,
    minute,
    month,
    trunc,
    unix_date,
    weekday,
)

from starhaul.functions.columns import ColumnOrName, as_column, evaluate_once

# The extract's M/d/yyyy H:mm format, anchored to match the whole string.
_EXTRACT_TIMESTAMP_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]\d\z"


def parse_timestamp(column: str) -> Column:
    """Parse a strict ``M/d/yyyy H:mm`` timestamp. Return null for other formats and invalid dates."""
    return _parse_via_cast(
        column,
        f"{_iso_date_sql(column)} || ' ' || substring_index({column}, ' ', -1)",
        "timestamp_ntz",
    )


def parse_date(column: str) -> Column:
    """Parse the date part of a timestamp string, using the same rules as :func:`parse_timestamp`."""
    return _parse_via_cast(column, _iso_date_sql(column), "date")


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return date_sub(date, weekday(date))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increments by one per calendar month."""
    return F.year(date) * 12 + month(date) - 1


def minute_index(timestamp: ColumnOrName) -> Column:
    """Return the number of minutes since 1970-01-01 00:00."""
    epoch_days = unix_date(as_column(timestamp).cast("date")).cast("bigint")
    return (epoch_days * 24 + hour(timestamp)) * 60 + minute(timestamp)


def lines_with_order_date(staging: DataFrame) -> DataFrame:
    """Return the staging rows with a parseable order date, adding ``ordered_at`` and ``order_day`` columns."""
    parsed = staging.withColumn(
        "ordered_at", evaluate_once(parse_timestamp("order_date"))
    )
    return parsed.filter("ordered_at IS NOT NULL").withColumn(
        "order_day", col("ordered_at").cast("date")
    )


def _parse_via_cast(column: str, iso_sql: str, data_type: str) -> Column:
    """Parse by casting an ISO string, which is faster than a format pattern and independent of session settings."""
    return expr(
        f"if({column} RLIKE r'{_EXTRACT_TIMESTAMP_PATTERN}', try_cast({iso_sql} AS {data_type}), NULL)"
    )


def _iso_date_sql(column: str) -> str:
    year = f"left(substring_index({column}, '/', -1), 4)"
    return f"{year} || '-' || replace(substring_index({column}, '/', 2), '/', '-')"
