"""Table names and schemas for the extract, the staging table and the star schema."""

from dataclasses import astuple, dataclass

# Order extract headers in file order, mapped to the data types of their staging columns.
EXTRACT_TYPES = {
    "Type": "string",
    "Days for shipping (real)": "int",
    "Days for shipment (scheduled)": "int",
    "Benefit per order": "double",
    "Sales per customer": "double",
    "Delivery Status": "string",
    "Late_delivery_risk": "int",
    "Category Id": "bigint",
    "Category Name": "string",
    "Customer City": "string",
    "Customer Country": "string",
    "Customer Email": "string",
    "Customer Fname": "string",
    "Customer Id": "bigint",
    "Customer Lname": "string",
    "Customer Password": "string",
    "Customer Segment": "string",
    "Customer State": "string",
    "Customer Street": "string",
    "Customer Zipcode": "int",
    "Department Id": "bigint",
    "Department Name": "string",
    "Latitude": "double",
    "Longitude": "double",
    "Market": "string",
    "Order City": "string",
    "Order Country": "string",
    "Order Customer Id": "bigint",
    "order date (DateOrders)": "string",
    "Order Id": "bigint",
    "Order Item Cardprod Id": "bigint",
    "Order Item Discount": "double",
    "Order Item Discount Rate": "double",
    "Order Item Id": "bigint",
    "Order Item Product Price": "double",
    "Order Item Profit Ratio": "double",
    "Order Item Quantity": "int",
    "Sales": "double",
    "Order Item Total": "double",
    "Order Profit Per Order": "double",
    "Order Region": "string",
    "Order State": "string",
    "Order Status": "string",
    "Order Zipcode": "int",
    "Product Card Id": "bigint",
    "Product Category Id": "bigint",
    "Product Description": "string",
    "Product Image": "string",
    "Product Name": "string",
    "Product Price": "double",
    "Product Status": "int",
    "shipping date (DateOrders)": "string",
    "Shipping Mode": "string",
}


def staging_name(header: str) -> str:
    """Convert an extract header to its staging column name."""
    cleaned = header.removesuffix(" (DateOrders)").replace("(", "").replace(")", "")
    return cleaned.lower().replace(" ", "_")


EXTRACT_HEADERS = tuple(EXTRACT_TYPES)
STAGING_TYPES = {staging_name(header): dtype for header, dtype in EXTRACT_TYPES.items()}
STAGING_COLUMNS = tuple(STAGING_TYPES)
STAGING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STAGING_TYPES.items())

# Schemas of the data folder tables. Declaring them avoids schema inference from the file footers on every read.
TABLE_SCHEMAS = {
    "extract_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "extract_files": "file_id bigint, file_name string, charset string, content binary",
    "staged_lines": STAGING_SCHEMA,
    "line_changes": (
        f"change_id bigint, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz, {STAGING_SCHEMA}"
    ),
    "stored_facts": (
        "order_id bigint, customer_id bigint, product_id bigint, category_id bigint, shipping_id bigint, "
        "region_id bigint, order_date date, quantity int, sales double, discount double, profit double, "
        "profit_ratio double, delivery_status string, late_delivery_risk int"
    ),
    "stored_customers": (
        "customer_id bigint, first_name string, last_name string, segment string, city string, "
        "state string, country string, zipcode int"
    ),
    "stored_categories": "category_id bigint, category_name string, department_id bigint, department_name string",
    "stored_products": (
        "product_id bigint, product_name string, category_id bigint, product_price double, product_status int"
    ),
    "stored_shipping": (
        "shipping_id bigint, shipping_mode string, delivery_status string, scheduled_days int, actual_days int"
    ),
    "stored_regions": "region_id bigint, market string, region string",
    "stored_dates": "full_date date, year int, quarter int, month int, day int",
    "member_arrivals": (
        "arrival_id bigint, arrived_at timestamp_ntz, customer_id bigint, product_id bigint, shipping_id bigint, "
        "shipping_mode string, delivery_status string, region_id bigint, market string, region string"
    ),
    "customer_accounts": (
        "customer_id bigint, customer_fname string, customer_lname string, customer_street string, "
        "customer_city string, customer_zipcode int"
    ),
    "account_reviews": "review_id bigint, reviewed_on date, customer_a bigint, customer_b bigint, same_person boolean",
    "freight_rates": (
        "rate_id bigint, order_country string, shipping_mode string, base_charge double, unit_charge double, "
        "late_cost double"
    ),
}


@dataclass(frozen=True)
class StarNames:
    """Store-specific names of the staging table, the six dimensions and the fact table."""

    staging: str
    customers: str
    categories: str
    products: str
    shipping: str
    regions: str
    dates: str
    facts: str

    @property
    def tables(self) -> tuple[str, ...]:
        """All eight table names, in build order."""
        return astuple(self)

    def name_of(self, warehouse_name: str) -> str:
        """Return this store's name for the warehouse table ``warehouse_name``."""
        return self.tables[WAREHOUSE_NAMES.tables.index(warehouse_name)]

    @property
    def dimension_keys(self) -> dict[str, str]:
        """The id column of each dimension that has one."""
        return {
            self.customers: "customer_id",
            self.products: "product_id",
            self.categories: "category_id",
            self.shipping: "shipping_id",
            self.regions: "region_id",
        }


WAREHOUSE_NAMES = StarNames(
    staging="staging",
    customers="dim_customer",
    categories="dim_category",
    products="dim_product",
    shipping="dim_shipping",
    regions="dim_region",
    dates="dim_date",
    facts="fact_orders",
)

DATA_FOLDER_NAMES = StarNames(
    staging="staged_lines",
    customers="stored_customers",
    categories="stored_categories",
    products="stored_products",
    shipping="stored_shipping",
    regions="stored_regions",
    dates="stored_dates",
    facts="stored_facts",
)
