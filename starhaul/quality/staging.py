"""Data quality checks on the staging table, for issues that building the star schema would hide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    get,
    length,
    lit,
    row_number,
    when,
    xxhash64,
)

from starhaul.functions.columns import (
    all_not_null,
    evaluate_once,
    index_rows,
    explode_structs,
    make_struct,
    union_all,
)
from starhaul.functions.dates import parse_timestamp
from starhaul.functions.fields import is_blank
from starhaul.functions.text import normalize_alphanumeric
from starhaul.operators.joins import lookup
from starhaul.session import on_all_cores
from starhaul.star.dimensions import CUSTOMER_ATTRIBUTES

# Maps each dimension to its key and attribute columns in staging.
DIMENSION_ATTRIBUTES = {
    "customer": ("customer_id", tuple(CUSTOMER_ATTRIBUTES.values())),
    "product": (
        "product_card_id",
        ("product_name", "product_category_id", "product_price", "product_status"),
    ),
    "category": ("category_id", ("category_name", "department_id", "department_name")),
}

# Categorical columns that reports group by.
REPORT_LABELS = (
    "market",
    "order_region",
    "order_country",
    "customer_segment",
    "customer_country",
    "shipping_mode",
    "delivery_status",
    "order_status",
    "type",
    "category_name",
    "department_name",
)

# Maps each rule to a SQL expression: the recorded amount minus the amount derived from the line's other columns.
AMOUNT_RULES = {
    "sales": "sales - order_item_product_price * order_item_quantity",
    "discount": "order_item_discount - sales * order_item_discount_rate",
    "total": "order_item_total - (sales - order_item_discount)",
    "profit": "order_profit_per_order - order_item_total * order_item_profit_ratio",
}

# The smallest difference that still exceeds one cent when rounded to four decimal places.
AMOUNT_TOLERANCE = 0.01005

# Maps each rule to two columns that should hold the same id.
COPY_RULES = {
    "customer": ("customer_id", "order_customer_id"),
    "product": ("product_card_id", "order_item_cardprod_id"),
    "category": ("category_id", "product_category_id"),
}

# Maps each data type to the struct field that holds its values for profiling. Other types are cast to string.
_SLOT_BY_TYPE = {"int": "whole", "bigint": "whole", "double": "fraction"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, distinct and top value counts, plus blank count and max length for strings.

    All columns are counted in one scan and one shuffle, to which each task writes each distinct value once.
    """
    structs_sql = ", ".join(
        _cell_struct_sql(index, name, dtype)
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    values = on_all_cores(df).selectExpr(f"inline(array({structs_sql}))")
    values = values.groupBy("column", "whole", "fraction", "text").count()
    has_value = expr("whole IS NOT NULL OR fraction IS NOT NULL OR text IS NOT NULL")
    placeholders = index_rows(df.sparkSession, len(df.columns), "column").withColumn(
        "count", lit(0)
    )
    is_string = get(lit([dtype == "string" for _, dtype in df.dtypes]), "column")

    def count_where(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    grouped = union_all([values, placeholders]).groupBy("column")
    return grouped.agg(
        get(lit(df.columns), "column").alias("column_name"),
        F.sum(count_where(~has_value)).alias("nulls"),
        count_if(has_value).alias("distinct_values"),
        F.max(count_where(has_value)).alias("top_count"),
        when(is_string, F.sum(count_where(is_blank("text")))).alias("blanks"),
        when(is_string, F.max(length("text"))).alias("max_length"),
    ).drop("column")


def sample_raw_dates(staging: DataFrame, samples_per_region: int = 5) -> DataFrame:
    """Sample raw dates from each region, ranking by hash so that the result is independent of row order.

    Spark also applies the rank filter before the shuffle, so a large region does not overload one task.
    """
    sample_columns = ["order_item_id", "order_date", "shipping_date"]
    region_keys = ["market", "order_region"]
    hash_window = Window.partitionBy(*region_keys).orderBy("hash", *sample_columns)
    samples = (
        staging.select(
            *region_keys, *sample_columns, xxhash64(*sample_columns).alias("hash")
        )
        .withColumn("sample_no", row_number().over(hash_window))
        .filter(col("sample_no") <= samples_per_region)
    )
    region_counts = staging.groupBy(*region_keys).count()
    return (
        union_all([samples, region_counts])
        .withColumn("group_rows", F.max("count").over(Window.partitionBy(*region_keys)))
        .filter(all_not_null("sample_no"))
        .select(*region_keys, "sample_no", "group_rows", *sample_columns)
    )


def find_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Find attributes with conflicting values for the same customer, product or category."""
    attribute_dfs = []
    for dimension, (key, attributes) in DIMENSION_ATTRIBUTES.items():
        versions = (
            staging.filter(all_not_null(key))
            .groupBy(col(key).alias("key_id"), *attributes)
            .count()
        )
        structs = (
            make_struct(attribute=lit(name), value=col(name).cast("string"))
            for name in attributes
        )
        attribute_dfs.append(
            versions.select(
                lit(dimension).alias("dimension"),
                "key_id",
                "count",
                explode_structs(structs),
            )
        )
    group_keys = ["dimension", "key_id", "attribute"]
    return (
        union_all(attribute_dfs)
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("lines"),
            (F.sum("count") - F.max("count")).alias("minority_lines"),
        )
        .filter("variants > 1")
    )


def find_label_variants(
    staging: DataFrame, columns: Sequence[str] = REPORT_LABELS
) -> DataFrame:
    """Find labels that differ from their most frequent spelling only in case, accents, spacing or punctuation."""
    counts = (
        staging.unpivot([], list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("lines"))
        .withColumn("plain", evaluate_once(normalize_alphanumeric("label")))
        .filter("plain != ''")
    )
    canonical = first("label").over(
        Window.partitionBy("column_name", "plain").orderBy(desc("lines"), "label")
    )
    return counts.select(
        "column_name", "label", canonical.alias("usual_label"), "lines"
    ).filter("label != usual_label")


def find_duplicate_lines(staging: DataFrame) -> DataFrame:
    """Find duplicate line ids, with the number of rows and distinct versions of each.

    Duplicates are first identified from the id column alone, so only their rows are shuffled in full.
    """
    key = "order_item_id"
    lines = staging.filter(all_not_null(key))
    duplicate_ids = lines.groupBy(key).count().filter("count > 1").select(key)
    versions = (
        lookup(lines, duplicate_ids, key, "left_semi").groupBy(*staging.columns).count()
    )
    return versions.groupBy(key).agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    )


def check_line_consistency(staging: DataFrame) -> DataFrame:
    """Count checked lines and violations for each rule on amounts, redundant id columns and dates."""
    violations = {
        **{
            name: F.abs(expr(difference)) >= AMOUNT_TOLERANCE
            for name, difference in AMOUNT_RULES.items()
        },
        **{
            name: col(original) != col(copy)
            for name, (original, copy) in COPY_RULES.items()
        },
        "dates": parse_timestamp("shipping_date") < parse_timestamp("order_date"),
    }
    violation_flags = staging.select(
        *(condition.alias(name) for name, condition in violations.items())
    )
    summary = violation_flags.agg(
        *(
            make_struct(
                rule_name=lit(name), checked=count(name), violations=count_if(name)
            ).alias(name)
            for name in violations
        )
    )
    return summary.select(explode_structs(map(col, violations)))


def _cell_struct_sql(index: int, name: str, dtype: str) -> str:
    fields = {
        "whole": "NULL",
        "fraction": "NULL",
        "text": "NULL",
        _SLOT_BY_TYPE.get(dtype, "text"): f"`{name}`",
    }
    return (
        f"struct({index} AS column, bigint({fields['whole']}) AS whole, "
        f"double({fields['fraction']}) AS fraction, string({fields['text']}) AS text)"
    )
