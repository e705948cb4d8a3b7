"""Event schemas for each pipeline stage, from the shop's source data to the Silver table."""

VIEW_EVENT = "view"
CART_EVENT = "cart"
REMOVE_FROM_CART_EVENT = "remove_from_cart"
PURCHASE_EVENT = "purchase"

BRONZE_TABLE = "bronze_events"
SILVER_TABLE = "silver_events"

# The nine fields of a shop event, in CSV export order. All are strings until they are cleaned.
EVENT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Deduplication key: cleaned rows that match on these columns are the same event.
EVENT_KEY = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# High-cardinality ID columns with no meaningful sort order.
OPAQUE_ID_COLUMNS = ("product_id", "user_id", "user_session")

PRODUCT_ATTRIBUTES = ("main_category", "sub_category", "brand")

SILVER_TYPES = {
    "event_time": "timestamp",
    "event_type": "string",
    "product_id": "string",
    "category_id": "string",
    "main_category": "string",
    "sub_category": "string",
    "brand": "string",
    "price": "float",
    "user_id": "string",
    "user_session": "string",
}
SILVER_COLUMNS = tuple(SILVER_TYPES)

RAW_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)
BRONZE_EVENT_SCHEMA = f"{RAW_EVENT_SCHEMA}, loaded_at timestamp"
SILVER_EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SILVER_TYPES.items()
)
TYPED_EVENT_SCHEMA = f"{SILVER_EVENT_SCHEMA}, loaded_at timestamp"
FILE_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
TOPIC_RECORD_SCHEMA = "partition_no bigint, offset_no bigint, produced_at timestamp, msg_key binary, msg_value binary"
