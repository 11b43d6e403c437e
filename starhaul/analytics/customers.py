"""Customer analytics: RFM scores, revenue concentration, cohort retention, order history and active customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    scalar_aggregate,
    make_struct,
    union_all,
)
from starhaul.functions.dates import month_index, month_start
from starhaul.functions.money import cents_to_amount, total_cents, rounded_total_cents
from starhaul.operators.running import running
from starhaul.session import checkpoint

SCORE_LEVELS = 5


def rfm_scores(facts_df: DataFrame) -> DataFrame:
    """Score each customer's recency, order count and revenue from 1 to 5 by the share of customers ranked lower."""
    customers_df = checkpoint(
        _filter_valid_orders(facts_df)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("orders"),
            cents_to_amount(total_cents("sales")).alias("revenue"),
        )
    )
    metrics = {
        "r_score": unix_date("last_order"),
        "f_score": col("orders"),
        "m_score": col("revenue"),
    }
    enriched_df = customers_df.withColumns(
        {
            "latest": scalar_aggregate(customers_df, F.max("last_order")),
            "limits": _score_thresholds(customers_df, metrics),
        }
    )
    scores = {
        name: 1
        + sum(
            when(metric >= col("limits")[name][i], 1).otherwise(0)
            for i in range(SCORE_LEVELS - 1)
        )
        for name, metric in metrics.items()
    }
    recency = datediff("latest", "last_order").alias("recency_days")
    return enriched_df.select(
        "customer_id", recency, "orders", "revenue", *alias_columns(scores)
    )


def revenue_concentration(facts_df: DataFrame) -> DataFrame:
    """Rank customers with positive revenue in descending order, with their individual and cumulative shares."""
    totals_df = (
        facts_df.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(rounded_total_cents("sales").alias("cents"))
    )
    totals_df = checkpoint(totals_df.filter("cents > 0"))
    ranked_df = running(
        totals_df,
        [-col("cents"), "customer_id"],
        position="position",
        totals={"through": "cents"},
    )
    return ranked_df.withColumn(
        "whole", scalar_aggregate(totals_df, F.sum("cents"))
    ).selectExpr(
        "customer_id",
        "position",
        "cents / 100 AS revenue",
        "cents / whole AS share",
        "through / whole AS cumulative_share",
    )


def cohorts(facts_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first order month."""
    monthly = _filter_valid_orders(facts_df).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    # Pre-aggregate by month to keep window partitions small, even for the largest customer.
    monthly = monthly.agg(total_cents("sales").alias("cents"))
    activity_df = (
        monthly.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            cents_to_amount(F.sum("cents")).alias("revenue"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return activity_df.select(
        "cohort",
        "months_since",
        "active_customers",
        "cohort_size",
        retention,
        "revenue",
    )


def customer_order_history(facts_df: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically, with days since the previous order and cumulative revenue."""
    orders_df = (
        _filter_valid_orders(facts_df)
        .filter(all_not_null("order_id"))
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            rounded_total_cents("sales").alias("cents"),
        )
    )
    numbered_df = running(
        orders_df,
        ["order_date", "order_id"],
        by=["customer_id"],
        position="order_no",
        totals={"through": "cents"},
        previous={"previous_date": "order_date"},
    )
    return numbered_df.selectExpr(
        "customer_id",
        "order_id",
        "order_no",
        "order_date",
        "datediff(order_date, previous_date) AS gap_days",
        "cents / 100 AS revenue",
        "through / 100 AS lifetime_revenue",
    )


def active_customers(
    facts_df: DataFrame,
    dates_df: DataFrame,
    window_days: tuple[int, ...] = (30, 90, 365),
) -> DataFrame:
    """Compute exact daily counts of new customers and of active customers per trailing window in ``window_days``.

    A customer enters a window's count on their first order or on reactivation, and leaves once the window
    contains none of their orders. A running total of these entries and exits avoids a distinct count per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    # Deduplicate to one row per customer and day so window partitions are bounded by the number of calendar days.
    order_days_df = (
        _filter_valid_orders(facts_df).select("customer_id", "order_date").distinct()
    )
    order_days_df = order_days_df.withColumns(
        {
            "since": datediff("order_date", lag("order_date").over(customer_window)),
            "until": datediff(lead("order_date").over(customer_window), "order_date"),
        }
    )
    daily_df = order_days_df.groupBy("order_date").agg(
        count_if(isnull("since")).alias("new_customers"),
        *(
            expr(f"count_if(nvl(since > {days}, true)) AS enter_{days}")
            for days in window_days
        ),
        *(
            expr(f"count_if(nvl(until > {days}, true)) AS leave_{days}")
            for days in window_days
        ),
    )
    shifted_df = daily_df.withColumn("ahead", explode(lit([0, *window_days])))
    shifted_df = shifted_df.withColumn("full_date", date_add("order_date", "ahead"))
    calendar_df = dates_df.select("full_date", lit(True).alias("wanted"))
    deltas = union_all([shifted_df, calendar_df]).groupBy("full_date")
    deltas = deltas.agg(
        bool_or("wanted").alias("wanted"),
        expr("sum(if(ahead = 0, new_customers, 0)) AS new_customers"),
        *(
            expr(
                f"sum(CASE ahead WHEN 0 THEN enter_{days} WHEN {days} THEN -leave_{days} END) AS step_{days}"
            )
            for days in window_days
        ),
    )
    counts = {f"active_{days}d": f"step_{days}" for days in window_days}
    return (
        running(deltas, ["full_date"], totals=counts)
        .filter("wanted")
        .select("full_date", "new_customers", *counts)
    )


def _filter_valid_orders(facts_df: DataFrame) -> DataFrame:
    return facts_df.filter(all_not_null("customer_id", "order_date"))


def _score_thresholds(customers_df: DataFrame, metrics: dict[str, Column]) -> Column:
    """Return each score's minimum metric value for every level above 1, or null if no customer reaches the level.

    Comparing against these few thresholds avoids a skewed join of ranks on values that most customers share.
    """
    structs = (
        make_struct(score=lit(name), merit=metric.cast("double"))
        for name, metric in metrics.items()
    )
    histogram_df = (
        customers_df.select(explode_structs(structs)).groupBy("score", "merit").count()
    )
    cumulative_df = running(
        histogram_df, ["merit"], by=["score"], totals={"through": "count"}
    )
    levels_df = cumulative_df.withColumn(
        "everyone", scalar_aggregate(customers_df, count("*"))
    ).selectExpr(
        "score",
        "merit",
        f"1 + {SCORE_LEVELS} * (through - count) div everyone AS level",
    )

    def get_threshold(score: str, level: int) -> Column:
        return F.min(
            when((col("score") == score) & (col("level") >= level), col("merit"))
        )

    thresholds = {
        name: array(
            *(get_threshold(name, level) for level in range(2, SCORE_LEVELS + 1))
        )
        for name in metrics
    }
    return scalar_aggregate(levels_df, make_struct(**thresholds))
