"""Entity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starhaul.functions.columns import all_not_null, explode_structs, make_struct
from starhaul.functions.text import trim_and_lower_ascii
from starhaul.operators.components import label_components, build_shared_value_edges
from starhaul.session import work_table


def find_linked_accounts(staging: DataFrame) -> DataFrame:
    """Group customers into connected components linked by a shared email, or a shared street and zip code."""
    contacts = staging.select(
        "customer_id", "customer_email", "customer_street", "customer_zipcode"
    )
    contacts = work_table(contacts.filter(all_not_null("customer_id")).distinct())
    match_keys = [
        make_struct(text=trim_and_lower_ascii("customer_email"), scope=lit("email")),
        make_struct(
            text=trim_and_lower_ascii("customer_street"),
            scope=col("customer_zipcode").cast("string"),
        ),
    ]
    customer_keys = contacts.select("customer_id", explode_structs(match_keys)).filter(
        "text != '' AND scope IS NOT NULL"
    )
    edges = build_shared_value_edges(customer_keys, "customer_id", ["text", "scope"])
    return label_components(
        contacts.select("customer_id").distinct(), "customer_id", edges
    )
