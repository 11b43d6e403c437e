"""Model training and scoring on the staging table of a data directory or warehouse.

``cutoff`` separates the training period from the prediction period. A fitted model is saved to ``target``, which
must not exist and defaults to a new path in the shared directory. Predictions use the reloaded model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhaul.models import advice, customers, lateness, orders
from starhaul.models.demand import category_forecast
from starhaul.models.fitting import DEFAULT_CUTOFF
from starhaul.models.recommendations import recommend_products
from starhaul.sources.tables import open_star


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the late delivery risk of each new order from features available at order time."""
    return orders.predict_late_risk(open_star(spark, data_dir).staging, cutoff, target)


def shipping_days_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict actual shipping days for each new order, to improve on the scheduled estimate."""
    return orders.predict_shipping_days(
        open_star(spark, data_dir).staging, cutoff, target
    )


def fraud_order_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the fraud risk of each new order, so it can be reviewed before shipping."""
    return orders.predict_fraud_risk(open_star(spark, data_dir).staging, cutoff, target)


def late_delivery_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of shipping mode, region, season and order features associated with late delivery."""
    return lateness.find_lateness_factors(open_star(spark, data_dir).staging)


def shipping_mode_advice(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the shipping mode that best balances late delivery risk and profit for each new order."""
    star = open_star(spark, data_dir)
    costs = (
        star.source.read("freight_rates")
        if star.source.has("freight_rates")
        else advice.DEFAULT_COSTS
    )
    return advice.recommend_shipping_modes(star.staging, cutoff, costs)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast monthly units per category over the next six months, for purchase planning."""
    return category_forecast(open_star(spark, data_dir).staging, cutoff)


def customer_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's churn risk: the probability of placing no order in the next six months."""
    return customers.lapse_risks(open_star(spark, data_dir).staging, cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and revenue."""
    return customers.cluster_customers(open_star(spark, data_dir).staging)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the top ten unpurchased products for each customer, ranked by score."""
    return recommend_products(open_star(spark, data_dir).staging, cutoff)
