"""Product analytics: hierarchy rollup, best sellers, inventory planning, discount sensitivity and revenue bridge."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    ceil,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    lit,
    regr_slope,
    row_number,
    sqrt,
    try_divide,
    when,
    year,
    zeroifnull,
)

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    scalar_aggregate,
    make_struct,
)
from starhaul.functions.dates import lines_with_order_date, month_index
from starhaul.functions.money import cents_to_amount, total_cents
from starhaul.operators.joins import lookup
from starhaul.operators.running import running
from starhaul.session import checkpoint
from starhaul.sources.tables import Star

_HIERARCHY = ("department_id", "category_id", "product_id")
_LEVELS = ["total", "department", "category", "product"]


def hierarchy_rollup(star: Star) -> DataFrame:
    """Roll up revenue, margin and share of parent revenue by product, category, department and grand total.

    A product's place in the hierarchy comes from the dimension tables, not from the category on the fact row.
    """
    sales_df = star.facts.groupBy("product_id").agg(
        *(total_cents(name).alias(name) for name in ("sales", "profit"))
    )
    categories_df = star.products.groupBy("product_id").agg(
        F.min("category_id").alias("category_id")
    )
    departments_df = star.categories.groupBy("category_id").agg(
        F.min("department_id").alias("department_id")
    )
    enriched_df = lookup(
        lookup(sales_df, categories_df, "product_id"), departments_df, "category_id"
    )
    rollup_df = checkpoint(
        enriched_df.rollup(*_HIERARCHY).agg(
            (len(_HIERARCHY) - bit_count(grouping_id())).alias("depth"),
            cents_to_amount(F.sum("sales")).alias("revenue"),
            cents_to_amount(F.sum("profit")).alias("profit"),
        )
    )
    parents_df = rollup_df.filter(col("depth") < len(_HIERARCHY)).select(
        _path(col("depth")).alias("parent"), col("revenue").alias("parent_revenue")
    )
    return lookup(
        rollup_df.withColumn("parent", _path(col("depth") - 1)), parents_df, "parent"
    ).select(
        get(lit(_LEVELS), "depth").alias("level"),
        *_HIERARCHY,
        "revenue",
        "profit",
        try_divide("profit", "revenue").alias("margin"),
        try_divide("revenue", "parent_revenue").alias("parent_share"),
    )


def regional_best_sellers(staging_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue for each region and year."""
    group_cols = ["year", "market", "order_region"]
    sales_df = (
        lines_with_order_date(staging_df.filter(all_not_null("product_card_id")))
        .withColumns({"year": year("order_day"), "product_id": col("product_card_id")})
        .groupBy(*group_cols, "product_id")
        .agg(
            cents_to_amount(total_cents("sales")).alias("revenue"),
            zeroifnull(F.sum("order_item_quantity")).alias("quantity"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_id")
    )
    ranked_df = sales_df.select(
        *group_cols, rank.alias("position"), "product_id", "revenue", "quantity"
    )
    return ranked_df.filter(col("position") <= top_n)


def classify_abc_xyz(facts_df: DataFrame) -> DataFrame:
    """Classify products by revenue contribution (A, B, C) and monthly demand variability (X, Y, Z).

    A covers the top 80% of revenue and B the next 15%. The coefficient of variation is at most 0.5 for X and 1 for Y.
    """
    products_df = checkpoint(
        _filter_paid_sales(facts_df, "product_id")
        .groupBy("product_id", month_index("order_date").alias("month"))
        .agg(total_cents("sales").alias("cents"), F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.round(F.sum("cents")).alias("cents"),
            expr("max(month) - min(month) + 1 AS months"),
            *_demand_aggregates(),
        )
    )
    demand_cv = _demand_stddev(col("months")) * col("months") / col("units")
    ranked_df = running(
        products_df, [-col("cents"), "product_id"], totals={"through": "cents"}
    )
    ranked_df = ranked_df.withColumns(
        {"whole": scalar_aggregate(products_df, F.sum("cents")), "variation": demand_cv}
    )
    prior_sum = col("through") - col("cents")
    total = col("whole")
    rounded_cv = F.round("variation", 6)
    return ranked_df.select(
        "product_id",
        cents_to_amount("cents").alias("revenue"),
        when(prior_sum * 100 < total * 80, "A")
        .when(prior_sum * 100 < total * 95, "B")
        .otherwise("C")
        .alias("abc"),
        "variation",
        when(rounded_cv <= 0.5, "X")
        .when(rounded_cv <= 1, "Y")
        .otherwise("Z")
        .alias("xyz"),
    )


def reorder_points(
    facts_df: DataFrame, lead_days: int = 14, service_level: float = 0.95
) -> DataFrame:
    """Compute each product's safety stock and reorder point for the given ``lead_days`` and ``service_level``.

    Daily demand is measured from a product's first sale to the latest sale of any product, with days without
    sales counted as 0. Lead-time demand is assumed to be normally distributed.
    """
    demand_df = checkpoint(
        _filter_paid_sales(facts_df, "product_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
            *_demand_aggregates(),
        )
    )
    days = col("days")
    safety_stock = (
        NormalDist().inv_cdf(service_level)
        * math.sqrt(lead_days)
        * _demand_stddev(days)
    )
    daily_mean = col("units").cast("double") / days
    return demand_df.withColumn(
        "days",
        datediff(scalar_aggregate(demand_df, F.max("last_sale")), "first_sale") + 1,
    ).select(
        "product_id",
        days,
        daily_mean.alias("daily_mean"),
        _demand_stddev(days).alias("daily_deviation"),
        safety_stock.alias("safety_stock"),
        ceil(F.round(lead_days * daily_mean + safety_stock, 6)).alias("reorder_point"),
    )


def discount_slopes(staging_df: DataFrame) -> DataFrame:
    """Compute the least-squares slopes of quantity and profit ratio against discount rate for each category."""
    rate_col = "order_item_discount_rate"
    valid_df = staging_df.filter(all_not_null("category_id", rate_col)).filter(
        "order_item_quantity > 0 AND order_item_profit_ratio BETWEEN -5 AND 5"
    )
    rates_differ = F.min(rate_col) < F.max(rate_col)
    return valid_df.groupBy("category_id").agg(
        count("*").alias("lines"),
        avg(rate_col).alias("mean_rate"),
        when(rates_differ, regr_slope("order_item_quantity", rate_col)).alias(
            "quantity_slope"
        ),
        when(rates_differ, regr_slope("order_item_profit_ratio", rate_col)).alias(
            "profit_slope"
        ),
    )


def yearly_revenue_bridge(facts_df: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price, and new and lost products."""
    yearly_df = (
        _filter_paid_sales(facts_df, "category_id", "product_id")
        .groupBy("category_id", "product_id", year("order_date").alias("year"))
        .agg(total_cents("sales").alias("cents"), F.sum("quantity").alias("units"))
    )
    # Emit each row for its own year and the next to align current and prior-year values without a self-join.
    year_offset = col("ahead")
    yoy_df = (
        yearly_df.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("category_id", "product_id", (col("year") + year_offset).alias("year"))
        .agg(
            *(
                F.sum(when(year_offset == 0, col(name))).alias(name)
                for name in ("cents", "units")
            ),
            *(
                F.sum(when(year_offset == 1, col(name))).alias(f"prior_{name}")
                for name in ("cents", "units")
            ),
        )
    )
    aggs = {
        "prior_revenue": F.sum("prior_cents"),
        "revenue": F.sum("cents"),
        "volume_effect": _sum_effect(
            "(units - prior_units) * prior_cents / prior_units"
        ),
        "price_effect": _sum_effect("cents - units * prior_cents / prior_units"),
        "new_revenue": expr("sum(if(prior_cents IS NULL, cents, 0))"),
        "lost_revenue": expr("sum(if(cents IS NULL, prior_cents, 0))"),
    }
    bridge_df = yoy_df.groupBy("category_id", "year").agg(
        *alias_columns({name: agg / 100 for name, agg in aggs.items()})
    )
    return bridge_df.filter(all_not_null("prior_revenue", "revenue"))


def _filter_paid_sales(facts_df: DataFrame, *key_cols: str) -> DataFrame:
    """Filter to facts with a non-null order date and ``key_cols``, excluding returns and free items."""
    return facts_df.filter(all_not_null("order_date", *key_cols)).filter(
        "sales > 0 AND quantity > 0"
    )


def _demand_aggregates() -> list[Column]:
    """Return the sum and sum of squares of ``units`` as exact decimals."""
    units = col("units").cast("decimal(18)")
    return [F.sum(units).alias("units"), F.sum(units * units).alias("squares")]


def _demand_stddev(num_periods: Column) -> Column:
    """Compute the population standard deviation of units from :func:`_demand_aggregates`.

    Zero-demand periods need no rows; they only have to be counted in ``num_periods``.
    """
    return (
        sqrt(num_periods * col("squares") - col("units") * col("units")) / num_periods
    )


def _sum_effect(cents_expr: str) -> Column:
    """Sum a revenue effect, returning 0 if the total's magnitude is below half a cent."""
    effect = F.sum(expr(cents_expr))
    return when(F.abs(effect) >= 0.5, effect).otherwise(0)


def _path(depth: Column) -> Column:
    """Build the join key for a row's hierarchy group at ``depth``. Using a struct makes the join null-safe."""
    ids = {
        name: when(depth > level, col(name))
        for level, name in enumerate(_HIERARCHY[:-1])
    }
    return make_struct(depth=depth, **ids)
