"""Business reports that run against a data directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starhaul.analytics import (
    customers,
    dashboard,
    products,
    restatement,
    sales,
    shipping,
    sketches,
)
from starhaul.analytics.views import publish_views, view
from starhaul.sources.tables import DataFolder, open_star, store_table
from starhaul.sources.warehouse import Warehouse


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of revenue, profit, quantity and orders per month."""
    return _published(spark, data_dir, "sales_summary")


def customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of customers, revenue and profit per customer segment."""
    return _published(spark, data_dir, "customer_analysis")


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of revenue, profit and orders per market and region."""
    return _published(spark, data_dir, "region_performance")


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of orders, late lines and revenue per shipping mode and delivery status."""
    return _published(spark, data_dir, "shipping_performance")


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, profit and order KPIs with their formatted strings."""
    return dashboard.headline_totals(view(open_star(spark, data_dir), "sales_summary"))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by revenue."""
    return dashboard.top_regions_by_revenue(
        view(open_star(spark, data_dir), "region_performance")
    )


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four views and return all dashboard metrics derived from them."""
    publish_views(open_star(spark, data_dir))
    return dashboard.dashboard_metrics(spark)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit and orders by year, market, segment and shipping mode, with all subtotals."""
    return sales.cube(open_star(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per market with month-over-month and year-over-year ratios and year-to-date totals."""
    return sales.market_growth(open_star(spark, data_dir).staging)


def region_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily revenue with trailing 7-day and 28-day totals, including days without sales."""
    star = open_star(spark, data_dir)
    return sales.rolling_revenue(star.facts, star.dates)


def region_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each region's daily order count against a trailing four-week baseline."""
    star = open_star(spark, data_dir)
    return sales.volume_anomalies(star.facts, star.dates)


def sales_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare previously reported monthly figures before and after late-arriving corrections."""
    changes_df = DataFolder(spark, data_dir).read("line_changes")
    return restatement.restated_months(open_star(spark, data_dir).staging, changes_df)


def kpi_as_known_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time KPI totals as of each daily refresh."""
    changes_df = DataFolder(spark, data_dir).read("line_changes")
    return restatement.totals_as_known(open_star(spark, data_dir).staging, changes_df)


def product_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, margin and share of parent revenue by department, category and product."""
    return products.hierarchy_rollup(open_star(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each region and year."""
    return products.regional_best_sellers(open_star(spark, data_dir).staging)


def product_abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue contribution and demand variability for inventory planning."""
    return products.classify_abc_xyz(open_star(spark, data_dir).facts)


def product_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's safety stock and reorder point for a two-week lead time."""
    return products.reorder_points(open_star(spark, data_dir).facts)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quantity and profit ratio on discount rate for each category."""
    return products.discount_slopes(open_star(spark, data_dir).staging)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price, and new and lost products."""
    return products.yearly_revenue_bridge(open_star(spark, data_dir).facts)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(open_star(spark, data_dir).facts)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with cumulative shares for Pareto analysis."""
    return customers.revenue_concentration(open_star(spark, data_dir).facts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohorts(open_star(spark, data_dir).facts)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with days since the previous order and cumulative revenue."""
    return customers.customer_order_history(open_star(spark, data_dir).facts)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who ordered in the trailing 30, 90 and 365 days for each calendar day."""
    star = open_star(spark, data_dir)
    return customers.active_customers(star.facts, star.dates)


def shipping_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of shipping delay (actual minus scheduled days) per shipping mode and region."""
    return shipping.delay_distribution(open_star(spark, data_dir).staging)


def lane_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shipments with all lines on time, per destination country and shipping mode."""
    return shipping.on_time_rate_by_lane(open_star(spark, data_dir).staging)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of lines that are ordered but not yet shipped."""
    return shipping.daily_backlog(open_star(spark, data_dir).staging)


def shipping_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks in which most of a region's order lines were delivered late."""
    return shipping.detect_disruptions(open_star(spark, data_dir).facts)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly sketches and merge them to estimate distinct orders and customers for any period."""
    sketches_df = sketches.monthly_sketches(open_star(spark, data_dir).facts)
    return sketches.roll_up_sketches(
        store_table(Warehouse(spark, target), "monthly_sketches", sketches_df)
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each market."""
    return sketches.order_value_percentiles(open_star(spark, data_dir).staging)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers, products and orders (at least 1% of order lines) without counting every key."""
    return sketches.find_heavy_hitters(open_star(spark, data_dir).staging)


def approx_category_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories, for cross-selling."""
    return sketches.audience_overlap(open_star(spark, data_dir).facts)


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    publish_views(open_star(spark, data_dir), [name])
    return spark.table(name)
