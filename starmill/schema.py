"""Schema definitions for the nine sources and the ten warehouse tables.

Extracted rows also carry ``row_seq``, their position in arrival order. In all rules, "first row" means the row with
the lowest ``row_seq``. Stored extracts add ``load_no``, which identifies the batch that delivered the row.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

TEXT = "string"
WHOLE = "bigint"
REAL = "double"
TIME = "timestamp_ntz"

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Source:
    """Schema and key definition for a raw data source."""

    name: str
    columns: Columns
    """Column names in source order, mapped to their logical data types."""
    key: tuple[str, ...]
    """The business key; empty if the source has none."""
    ids: tuple[str, ...]
    """Identifier columns. Rows with a null in any of them are skipped, as if they had not been delivered."""
    needs: tuple[str, ...] = ()
    """Additional required columns. The first row for a key is rejected if any of them is null."""

    @property
    def required(self) -> tuple[str, ...]:
        """All columns that must be non-null for a row to be loaded."""
        return (*self.ids, *self.needs)

    @property
    def times(self) -> tuple[str, ...]:
        return tuple(
            name for name, data_type in self.columns.items() if data_type == TIME
        )

    @property
    def raw_columns(self) -> Columns:
        """The extract schema. Timestamps remain strings until cleaning so that unparsable values can be reported."""
        return {
            name: TEXT if data_type == TIME else data_type
            for name, data_type in self.columns.items()
        }


# The "lenght" misspelling in two of these columns comes from the source data.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
CUSTOMER_ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
SELLER_ADDRESS = ("seller_zip_code_prefix", "seller_city", "seller_state")
REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")
REVIEW_SCORE_RANGE = (1, 5)
LOW_SCORE_THRESHOLD = 2

# The first day of the month in which an order item was purchased.
PURCHASE_MONTH = "purchase_month"

CATEGORIES = Source(
    "categories",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    key=("product_category_name",),
    ids=("product_category_name",),
)
CUSTOMERS = Source(
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        **dict.fromkeys(CUSTOMER_ADDRESS, TEXT),
    },
    key=("customer_id",),
    ids=("customer_id", "customer_unique_id"),
)
GEOLOCATION = Source(
    "geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": REAL,
        "geolocation_lng": REAL,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    key=(),
    ids=("geolocation_zip_code_prefix",),
)
ORDER_ITEMS = Source(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": WHOLE,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": REAL,
        "freight_value": REAL,
    },
    key=("order_id", "order_item_id"),
    ids=("order_id", "order_item_id", "product_id"),
)
ORDER_PAYMENTS = Source(
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": WHOLE,
        "payment_type": TEXT,
        "payment_installments": WHOLE,
        "payment_value": REAL,
    },
    key=("order_id", "payment_sequential"),
    ids=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = Source(
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": WHOLE,
        **dict.fromkeys(REVIEW_COMMENTS, TEXT),
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    key=("review_id",),
    ids=("review_id",),
    needs=("order_id",),
)
ORDERS = Source(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    key=("order_id",),
    ids=("order_id",),
    needs=("order_purchase_timestamp",),
)
PRODUCTS = Source(
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, WHOLE),
    },
    key=("product_id",),
    ids=("product_id",),
)
SELLERS = Source(
    "sellers",
    {"seller_id": TEXT, **dict.fromkeys(SELLER_ADDRESS, TEXT)},
    key=("seller_id",),
    ids=("seller_id",),
)

SOURCES = {
    source.name: source
    for source in (
        CATEGORIES,
        CUSTOMERS,
        GEOLOCATION,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        ORDERS,
        PRODUCTS,
        SELLERS,
    )
}


@dataclass(frozen=True, eq=False)
class Table:
    """Schema, constraints and upsert behavior for a warehouse table."""

    name: str
    staging: str
    source: Source
    columns: Columns
    key: tuple[str, ...]
    updates: tuple[str, ...] = ()
    """Columns overwritten on upsert. Empty for insert-only tables."""
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    """Foreign keys: each non-null value must exist in the parent table's key column of the same name."""
    fixed: tuple[str, ...] = ()
    """Immutable columns: loading an existing key with different values in them is a constraint violation."""
    staged_once: bool = True
    """Whether cleaning already deduplicates the staged rows by key."""
    partition_columns: Columns = field(default_factory=dict)
    """Additional derived columns used to partition the stored table."""

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns."""
        return (
            *self.key,
            *(column for column in self.source.needs if column in self.columns),
        )

    @property
    def sourced_parents(self) -> Mapping[str, "Table"]:
        """Foreign keys populated by the source. The others are always null and need no validation."""
        return {
            column: parent
            for column, parent in self.parents.items()
            if column in self.source.columns
        }


DIM_DATE = Table(
    "dim_date",
    "stage_date",
    ORDERS,
    {
        "date_key": WHOLE,
        "order_date": TIME,
        "day": WHOLE,
        "month": WHOLE,
        "year": WHOLE,
        "is_weekend": "boolean",
    },
    key=("date_key",),
)
DIM_GEOLOCATION = Table(
    "dim_geolocation",
    "stage_geolocation",
    GEOLOCATION,
    GEOLOCATION.columns,
    key=("geolocation_zip_code_prefix",),
)
DIM_PRODUCT_NAME = Table(
    "dim_product_name",
    "stage_product_name",
    CATEGORIES,
    CATEGORIES.columns,
    CATEGORIES.key,
    staged_once=False,
)
DIM_PRODUCTS = Table(
    "dim_products",
    "stage_products",
    PRODUCTS,
    {
        **PRODUCTS.columns,
        **dict.fromkeys(PRODUCT_MEASURES, REAL),
        "product_category_name_english": TEXT,
    },
    PRODUCTS.key,
    updates=(
        "product_category_name",
        *PRODUCT_MEASURES,
        "product_category_name_english",
    ),
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    "stage_customers",
    CUSTOMERS,
    CUSTOMERS.columns,
    CUSTOMERS.key,
    updates=CUSTOMER_ADDRESS,
)
DIM_SELLERS = Table(
    "dim_sellers",
    "stage_sellers",
    SELLERS,
    SELLERS.columns,
    SELLERS.key,
    updates=SELLER_ADDRESS,
)
DIM_ORDERS = Table(
    "dim_orders",
    "stage_orders",
    ORDERS,
    {**ORDERS.columns, "delivery_time_days": "int"},
    ORDERS.key,
    updates=("order_status",),
    parents={"customer_id": DIM_CUSTOMERS},
)
DIM_ORDERS_DETAILS = Table(
    "dim_orders_details",
    "stage_orders_details",
    ORDER_REVIEWS,
    ORDER_REVIEWS.columns,
    ORDER_REVIEWS.key,
    updates=("review_score", *REVIEW_COMMENTS, *ORDER_REVIEWS.times),
    parents={"order_id": DIM_ORDERS},
    fixed=("order_id",),
)
DIM_ORDER_PAYMENTS = Table(
    "dim_order_payments",
    "stage_order_payments",
    ORDER_PAYMENTS,
    ORDER_PAYMENTS.columns,
    ORDER_PAYMENTS.key,
    parents={"order_id": DIM_ORDERS},
    staged_once=False,
)
FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    "stage_order_items",
    ORDER_ITEMS,
    {
        "order_id": TEXT,
        "order_item_id": WHOLE,
        "product_id": TEXT,
        "seller_id": TEXT,
        "review_id": TEXT,
        "shipping_limit_date": TIME,
        "price": REAL,
        "freight_value": REAL,
        "total_item_cost": REAL,
        "order_purchase_timestamp": TIME,
        "date_key": WHOLE,
    },
    ORDER_ITEMS.key,
    parents={
        "order_id": DIM_ORDERS,
        "product_id": DIM_PRODUCTS,
        "seller_id": DIM_SELLERS,
        "review_id": DIM_ORDERS_DETAILS,
    },
    staged_once=False,
    partition_columns={PURCHASE_MONTH: "date"},
)

# Listed in dependency order: parent tables precede the tables that reference them.
STAR_TABLES = (
    DIM_DATE,
    DIM_GEOLOCATION,
    DIM_PRODUCT_NAME,
    DIM_PRODUCTS,
    DIM_CUSTOMERS,
    DIM_SELLERS,
    DIM_ORDERS,
    DIM_ORDERS_DETAILS,
    DIM_ORDER_PAYMENTS,
    FACT_ORDER_ITEMS,
)
TABLES = {table.name: table for table in STAR_TABLES}
