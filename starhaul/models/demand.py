"""Monthly demand forecasting by category."""

import math
from datetime import date
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, bool_or, col, get, lit, pmod, when

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    make_struct,
)
from starhaul.functions.dates import lines_with_order_date, month_index
from starhaul.models.fitting import DEFAULT_CUTOFF
from starhaul.session import checkpoint

BASELINE_MONTHS = 6

# Annual decay factor: the weight of a sale relative to one made a year later.
YEARLY_WEIGHT = 0.75

# Pseudocount that shrinks a category's seasonal index towards 1 when it has few in-season sales.
_PRIOR_UNITS = 20.0


def category_forecast(
    staging: DataFrame, cutoff: date = DEFAULT_CUTOFF, months: int = 6
) -> DataFrame:
    """Return forecast, actual and flat baseline units per category for ``months`` starting at the cutoff month.

    Total volume is forecast from trend and seasonality, then multiplied by the category's share and seasonal
    index. The full history is used, with each month weighted by volume and recency, so isolated old sales have
    little effect.
    """
    sales = lines_with_order_date(
        staging.filter(all_not_null("category_id")).filter("order_item_quantity > 0")
    )
    offset = (month_index("order_day") - month_index(lit(cutoff))).alias("offset")
    monthly = checkpoint(
        sales.groupBy("category_id", offset).agg(
            F.sum("order_item_quantity").alias("units")
        )
    )

    offset, units = col("offset"), col("units")
    is_past = offset < 0
    recency_weight = F.pow(lit(YEARLY_WEIGHT), -offset / 12)
    # Safe to collect: four-digit years bound the number of months.
    monthly_totals = dict(
        sorted(monthly.filter(is_past).groupBy("offset").agg(F.sum(units)).collect())
    )
    weighted_totals = {
        month: total * _recency_weight(month) for month, total in monthly_totals.items()
    }
    horizon_structs = [
        make_struct(
            ahead=lit(horizon),
            shop_forecast=lit(_forecast_total_units(monthly_totals, horizon)),
            shop_in_season=lit(
                float(
                    sum(
                        _seasonal_weight(month - horizon) * total
                        for month, total in weighted_totals.items()
                    )
                )
            ),
        )
        for horizon in range(months)
    ]

    def sum_units_where(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(when(condition, units * weight).otherwise(0))

    seasonal_weight = get(
        lit([_seasonal_weight(gap) for gap in range(12)]),
        pmod(offset - col("ahead"), lit(12)),
    )
    category_share = sum_units_where(is_past, recency_weight) / (
        sum(weighted_totals.values()) or 1
    )
    in_season_units = sum_units_where(is_past, recency_weight * seasonal_weight)
    seasonal_index = (in_season_units + _PRIOR_UNITS) / (
        category_share * col("shop_in_season") + _PRIOR_UNITS
    )
    output_columns = {
        "month": add_months(lit(cutoff.replace(day=1)), "ahead"),
        "actual_units": sum_units_where(offset == col("ahead")),
        "baseline_units": sum_units_where(offset.between(-BASELINE_MONTHS, -1))
        / BASELINE_MONTHS,
        "forecast_units": F.round(
            col("shop_forecast") * category_share * seasonal_index, 2
        ),
    }
    return (
        monthly.select("*", explode_structs(horizon_structs))
        .groupBy("category_id", "ahead", "shop_forecast", "shop_in_season")
        .agg(bool_or(is_past).alias("has_history"), *alias_columns(output_columns))
        .filter("has_history")
        .select("category_id", *output_columns)
    )


def _seasonal_weight(months_apart: int) -> float:
    """Return a Gaussian weight for calendar month distance: 1 for the same month, about 0.6 for adjacent months."""
    gap = min(months_apart % 12, -months_apart % 12)
    return math.exp(-gap * gap / 2)


def _recency_weight(month_offset: int) -> float:
    return YEARLY_WEIGHT ** (-month_offset / 12)


def _forecast_total_units(monthly_totals: dict[int, int], horizon: int) -> float:
    """Forecast a month's total units from the same month in earlier years, adjusted for annual growth.

    ``monthly_totals`` holds the months with sales in chronological order, keyed by offset from the cutoff. If nearly
    all sales fall within the last year, seasonality cannot be estimated and the monthly mean is returned.
    """
    total = sum(monthly_totals.values())
    first_active_month = next(
        (
            month
            for month, running_total in zip(
                monthly_totals, accumulate(monthly_totals.values())
            )
            if running_total > total / 100
        ),
        -1,
    )
    if first_active_month > -12:
        return total / -first_active_month
    weights = {
        month: units * _recency_weight(month)
        for month, units in monthly_totals.items()
        if (horizon - month) % 12 == 0
    }
    if not any(weights.values()):
        return 0.0
    log_growth = _yearly_log_growth(monthly_totals)
    log_projections = [
        math.log(monthly_totals[month]) + log_growth * (horizon - month) / 12
        for month in weights
    ]
    return math.exp(fmean(log_projections, list(weights.values())))


def _yearly_log_growth(monthly_totals: dict[int, int]) -> float:
    """Return the mean year-over-year log growth, weighting each pair of months by its smaller volume and recency."""
    pairs = [
        (monthly_totals[month - 12], units, _recency_weight(month))
        for month, units in monthly_totals.items()
        if month - 12 in monthly_totals
    ]
    weights = [
        min(earlier, later) * recency_weight for earlier, later, recency_weight in pairs
    ]
    weighted_growth = sum(
        weight * math.log(later / earlier)
        for weight, (earlier, later, _) in zip(weights, pairs)
    )
    return weighted_growth / max(sum(weights), 1)
