"""Explicit schemas of every table the library reads; nothing is inferred."""

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The fourteen columns of the analytics event log, in table order.
EVENT_COLUMNS = [
    "event_id", "event_time", "event_date", "user_id", "session_id", "event_type", "product_id",
    "category", "price", "page", "referrer", "device_family", "country", "properties",
]

EVENTS = _struct(
    ("event_id", S), ("event_time", TS), ("event_date", T.DateType()), ("user_id", S), ("session_id", S),
    ("event_type", S), ("product_id", S), ("category", S), ("price", D), ("page", S), ("referrer", S),
    ("device_family", S), ("country", S), ("properties", S),
)

TRACK_BATCHES = _struct(("batch_id", L), ("received_at", TS), ("user_agent", S), ("body", S))

OUTBOX = _struct(
    ("id", L), ("event_id", S), ("created_at", TS), ("event_type", S), ("payload", S), ("sent", B), ("sent_at", TS),
)

COLLECTIONS = _struct(("id", L), ("name", S), ("slug", S))
CATEGORIES = _struct(("slug", S), ("name", S), ("collection_id", L), ("image_url", S))
SUBCOLLECTIONS = _struct(("id", L), ("name", S), ("category_slug", S))
SUBCATEGORIES = _struct(("slug", S), ("name", S), ("subcollection_id", L), ("image_url", S))
PRODUCTS = _struct(
    ("slug", S), ("name", S), ("description", S), ("price", MONEY), ("subcategory_slug", S), ("image_url", S),
)
USERS = _struct(("id", L), ("username", S), ("created_at", TS), ("updated_at", TS))
SERVER_ACTIONS = _struct(
    ("action_id", L), ("action_time", TS), ("action", S), ("cart_id", S), ("product_slug", S), ("user_id", L),
    ("username", S), ("ip", S),
)
CART_COOKIES = _struct(("snapshot_id", L), ("cart_id", S), ("taken_at", TS), ("user_id", L), ("cookie", S))
GENERATION_RESULTS = _struct(("line_id", L), ("request_kind", S), ("line", S))

TABLES = {
    "shop_events": EVENTS,
    "track_batches": TRACK_BATCHES,
    "outbox_events": OUTBOX,
    "collections": COLLECTIONS,
    "categories": CATEGORIES,
    "subcollections": SUBCOLLECTIONS,
    "subcategories": SUBCATEGORIES,
    "products": PRODUCTS,
    "users": USERS,
    "server_actions": SERVER_ACTIONS,
    "cart_cookies": CART_COOKIES,
    "generation_results": GENERATION_RESULTS,
}
