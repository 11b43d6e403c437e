"""Shipping mode recommendations for orders."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    mode,
    when,
    zeroifnull,
)

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    scalar_aggregate,
    make_struct,
)
from starhaul.functions.text import format_label
from starhaul.models.fitting import DEFAULT_CUTOFF, fit_classifier, probability
from starhaul.models.orders import build_order_features
from starhaul.operators.joins import lookup, lookup_each
from starhaul.session import work_table

# Smoothing strength: at this many orders, a mode's predicted risk and the overall late rate have equal weight.
PRIOR_ORDERS = 10

_RISK_FEATURES = ("undertaking", "shipping_mode", "region", "month", "weekday", "size")
_LANE_KEYS = ["country", "shipping_mode"]
_COST_COLUMNS = ("base_charge", "unit_charge", "late_cost")


@dataclass(frozen=True)
class ShippingCosts:
    """Assumed costs of late delivery and faster shipping, used when freight rates are unavailable."""

    late_share_of_sales: float = 0.10
    per_day_faster: float = 2.50


DEFAULT_COSTS = ShippingCosts()


def recommend_shipping_modes(
    staging: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    costs: ShippingCosts | DataFrame = DEFAULT_COSTS,
) -> DataFrame:
    """Return the mode with the highest expected profit, and its expected gain, for each order from ``cutoff`` on.

    An order's promised days stay fixed across modes. The probability that a mode misses the promise is estimated
    from historical orders by region, month, weekday and size. A faster mode is recommended when the reduction in
    expected late cost outweighs its extra freight. Alternative modes whose scheduled days are unknown or exceed
    the promise are excluded regardless of cost.

    If ``costs`` is a freight rate table, the candidates are the modes with a rate for the order's country; otherwise
    they are the modes previously used for that country. The order's current mode is always a candidate.
    """
    orders = work_table(build_order_features(staging).fillna({"country": ""}))
    history = orders.filter(col("timed_on") < cutoff).filter(
        all_not_null("shipping_mode")
    )
    upcoming = orders.filter(col("ordered_on") >= cutoff)
    if isinstance(costs, ShippingCosts):
        options = _with_risk(
            _build_shipping_options(upcoming, history, history), history
        )
        freight_cost = costs.per_day_faster * expr(
            "nvl(double(current_days) - mode_days, 0)"
        )
        late_cost = costs.late_share_of_sales * greatest("sales", lit(0.0))
    else:
        lane_columns = {
            "country": format_label("order_country"),
            "shipping_mode": format_label("shipping_mode"),
        }
        rates = costs.select(*alias_columns(lane_columns), *_COST_COLUMNS)
        options = _with_freight_rates(
            _with_risk(_build_shipping_options(upcoming, history, rates), history),
            rates,
        )
        freight_cost = expr("base_charge + unit_charge * units")
        late_cost = col("late_cost")
    return _select_best_options(
        options.withColumn(
            "expected", col("profit") - freight_cost - col("risk") * late_cost
        )
    )


def _build_shipping_options(
    orders: DataFrame, history: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Return one row per order and candidate shipping mode.

    A null ``promised_days`` falls back to the current mode's typical scheduled days, then to the longest of any mode.
    """
    typical_days = mode("scheduled_days", deterministic=True).alias("mode_days")
    mode_stats = work_table(
        history.groupBy("shipping_mode").agg(typical_days, count("*").alias("uses"))
    )
    current_options = orders.withColumn("current_mode", col("shipping_mode"))
    lane_options = lookup(
        current_options.drop("shipping_mode"),
        lanes.select(*_LANE_KEYS).dropna().distinct(),
        "country",
        "inner",
    )
    options = current_options.unionByName(
        lane_options.filter("shipping_mode IS DISTINCT FROM current_mode")
    )
    current_mode_days = mode_stats.selectExpr(
        "shipping_mode AS current_mode", "mode_days AS current_days"
    )
    promised_days = coalesce(
        "promised_days",
        "current_days",
        scalar_aggregate(mode_stats, F.max("mode_days")),
    )
    options = lookup_each(
        options, {"shipping_mode": mode_stats, "current_mode": current_mode_days}
    )
    options = options.withColumn("promised_days", promised_days)
    return work_table(
        options.withColumn("current_days", coalesce("current_days", "promised_days"))
    )


def _mode_promise_feature() -> Column:
    """Return the categorical feature cross of shipping mode and promised days."""
    return concat_ws(" within ", "shipping_mode", "promised_days")


def _with_risk(options: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of exceeding the promised days.

    Each shipped order yields one training example per candidate ``promised_days`` value for its mode.
    """
    mode_promises = options.select("shipping_mode", "promised_days").distinct()
    examples = lookup(
        history.drop("promised_days"), mode_promises, "shipping_mode", "inner"
    )
    examples = examples.withColumns(
        {
            "undertaking": _mode_promise_feature(),
            "missed": expr("int(actual_days > promised_days)"),
        }
    )
    model = fit_classifier(examples, _RISK_FEATURES, "missed")
    base_rate = coalesce(
        scalar_aggregate(history, expr("avg(int(actual_days > scheduled_days))")),
        lit(0.5),
    )
    order_count = zeroifnull("uses")
    risk = (order_count * probability() + PRIOR_ORDERS * base_rate) / (
        order_count + PRIOR_ORDERS
    )
    scored = model.transform(options.withColumn("undertaking", _mode_promise_feature()))
    return scored.select(*options.columns, risk.alias("risk"))


def _with_freight_rates(options: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each option to all rates for its lane. Missing rates fall back to the mode's mean, then the overall mean."""
    mean_rates = rates.groupBy("shipping_mode").agg(
        *(avg(name).alias(f"mean_{name}") for name in _COST_COLUMNS)
    )
    priced = lookup_each(
        options, {tuple(_LANE_KEYS): rates, "shipping_mode": mean_rates}
    )
    return priced.withColumns(
        {
            name: coalesce(
                name, f"mean_{name}", scalar_aggregate(rates, avg(name)), lit(0.0)
            )
            for name in _COST_COLUMNS
        }
    )


def _select_best_options(options: DataFrame) -> DataFrame:
    is_current = col("shipping_mode") == col("current_mode")
    is_eligible = is_current | (col("mode_days") <= col("promised_days"))
    option = make_struct(
        expected="expected", stays=is_current, mode="shipping_mode", risk="risk"
    )
    best_options = options.groupBy("order_id", "promised_days", "current_mode").agg(
        F.max(when(is_eligible, option)).alias("best"),
        F.max(when(is_current, option)).alias("current"),
    )
    output_columns = {
        "advised_mode": coalesce("best.mode", "current_mode"),
        "current_late_risk": "current.risk",
        "advised_late_risk": "best.risk",
        "expected_profit": F.round("best.expected", 2),
        "expected_gain": F.round(col("best.expected") - col("current.expected"), 2),
    }
    return best_options.select(
        "order_id", "promised_days", "current_mode", *alias_columns(output_columns)
    )
