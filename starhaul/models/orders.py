"""Prediction of order outcomes from features available at order time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    dayname,
    expr,
    get,
    greatest,
    lit,
    monthname,
    when,
)

from starhaul.functions.columns import all_not_null
from starhaul.functions.dates import lines_with_order_date
from starhaul.functions.money import cents_to_amount, total_cents
from starhaul.functions.text import format_label
from starhaul.models.fitting import (
    DEFAULT_CUTOFF,
    fit_classifier,
    fit_regressor,
    probability,
    save_and_reload_model,
)
from starhaul.session import work_table
from starhaul.star.facts import is_late

DELAY_FEATURES = (
    "shipping_mode",
    "promise",
    "market",
    "region",
    "month",
    "weekday",
    "size",
)
FRAUD_FEATURES = ("payment", "shipping_mode", "market", "region", "daytime")

_CATEGORICAL_COLUMNS = {
    "shipping_mode": "shipping_mode",
    "market": "market",
    "region": "order_region",
    "country": "order_country",
    "payment": "type",
}


def build_order_features(staging: DataFrame) -> DataFrame:
    """Build one row of features and outcomes per dated order.

    Features are categorical strings derived only from columns known at order time, to avoid leakage. The outcomes
    are ``is_late``, ``is_fraud`` and ``has_shipped``. Lines with both actual and scheduled shipping days also provide
    ``actual_days``, ``scheduled_days`` and ``timed_on``, the earliest order date of those lines.
    """
    has_shipping_days = all_not_null(
        "days_for_shipping_real", "days_for_shipment_scheduled"
    )
    lines = lines_with_order_date(staging.filter(all_not_null("order_id")))
    orders = lines.groupBy("order_id").agg(
        *(F.max(column).alias(name) for name, column in _CATEGORICAL_COLUMNS.items()),
        F.min("ordered_at").alias("ordered_at"),
        count("*").alias("lines"),
        F.sum(greatest("order_item_quantity", lit(0))).alias("units"),
        F.max("days_for_shipment_scheduled").alias("promised_days"),
        cents_to_amount(total_cents("sales")).alias("sales"),
        cents_to_amount(total_cents("order_profit_per_order")).alias("profit"),
        bool_or(is_late()).cast("int").alias("is_late"),
        bool_or(col("order_status").eqNullSafe("FRAUD")).cast("int").alias("is_fraud"),
        (count("days_for_shipping_real") > 0).alias("has_shipped"),
        F.max(when(has_shipping_days, col("days_for_shipping_real"))).alias(
            "actual_days"
        ),
        F.max(when(has_shipping_days, col("days_for_shipment_scheduled"))).alias(
            "scheduled_days"
        ),
        F.min(when(has_shipping_days, col("order_day"))).alias("timed_on"),
    )
    features = {
        **{name: format_label(name) for name in _CATEGORICAL_COLUMNS},
        # Region names are not unique across markets.
        "region": concat(format_label("market"), lit(" / "), format_label("region")),
        "promise": col("promised_days").cast("string"),
        "month": monthname("ordered_at"),
        "weekday": dayname("ordered_at"),
        "daytime": get(
            lit(["Night", "Morning", "Afternoon", "Evening"]),
            expr("int(hour(ordered_at) / 6)"),
        ),
        "size": expr(
            "CASE WHEN lines > 10 THEN '11+' WHEN lines > 5 THEN '6-10' ELSE string(lines) END"
        ),
        "ordered_on": col("ordered_at").cast("date"),
    }
    return orders.withColumns(features)


def predict_late_risk(
    staging: DataFrame, cutoff: date = DEFAULT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Predict the late delivery probability for each order from ``cutoff`` on, training on earlier orders."""
    return _predict_risk(
        staging, "is_late", (*DELAY_FEATURES, "payment", "daytime"), cutoff, model_path
    )


def predict_fraud_risk(
    staging: DataFrame, cutoff: date = DEFAULT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Predict the probability that each order from ``cutoff`` on is flagged as fraud, training on earlier orders."""
    return _predict_risk(staging, "is_fraud", FRAUD_FEATURES, cutoff, model_path)


def predict_shipping_days(
    staging: DataFrame, cutoff: date = DEFAULT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Predict shipping days for each order from ``cutoff`` on, training on earlier orders.

    Predictions are rounded to whole days to match delivery promises, which also gives a lower absolute error than
    the mean. Features use all of an order's lines, since it is not known at order time which will have actual
    shipping days.
    """
    required_columns = [
        "order_id",
        "timed_on",
        "scheduled_days",
        "actual_days",
        *DELAY_FEATURES,
    ]
    orders = work_table(build_order_features(staging).select(*required_columns))
    model = fit_regressor(
        orders.filter(col("timed_on") < cutoff), DELAY_FEATURES, "actual_days"
    )
    model = save_and_reload_model(staging.sparkSession, model, model_path)
    scored = model.transform(orders.filter(col("timed_on") >= cutoff))
    predicted_days = greatest(F.round("prediction"), lit(0.0))
    return scored.select(
        "order_id",
        "scheduled_days",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )


def _predict_risk(
    staging: DataFrame,
    label: str,
    features: tuple[str, ...],
    cutoff: date,
    model_path: str | None,
) -> DataFrame:
    orders = work_table(
        build_order_features(staging).select("order_id", "ordered_on", label, *features)
    )
    model = fit_classifier(orders.filter(col("ordered_on") < cutoff), features, label)
    model = save_and_reload_model(staging.sparkSession, model, model_path)
    scored = model.transform(orders.filter(col("ordered_on") >= cutoff))
    return scored.select("order_id", label, probability().alias("risk"))
