"""Declared schemas of every input and of the decoded messages.

Inputs are always read with these schemas, never inferred, so a file with a
drifted column fails at the scan instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TOPIC_RECORD = _schema(
    ("partition", I), ("offset", L), ("timestamp", TS), ("topic", S), ("key", S), ("value", S)
)

SHOP_FEED = TOPIC_RECORD

PRODUCTS = _schema(("product_id", L), ("name", S), ("description", S), ("price", MONEY), ("category", S))

ORDER_ITEMS = _schema(
    ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price_per_unit", MONEY)
)

CARD_TXNS = _schema(
    ("txn_id", S), ("ts", TS), ("city", S), ("customer_id", S), ("account", S), ("card_id", S),
    ("amount", I), ("received_at", TS), ("line_no", L),
)

WATCHED_CUSTOMERS = _schema(("customer_id", S), ("account", S))

LOST_CARDS = _schema(("card_id", S), ("reported_at", TS), ("name", S), ("status", S))

TRADES = _schema(("symbol", S), ("date", S), ("time", S), ("price", D), ("volume", I))

TRIPS = _schema(
    ("cab_id", S), ("plate", S), ("cab_type", S), ("driver", S), ("completed", S), ("pickup", S),
    ("destination", S), ("passengers", S), ("logged_at", TS),
)

WEB_VISITS = _schema(
    ("user_id", S), ("network", S), ("user_ip", S), ("country", S), ("website", S), ("clicks", I),
    ("visited_at", TS),
)

WIKI_FEED = _schema(("received_at", TS), ("data", S))

TXN_CHANGES = _schema(("partition", I), ("offset", L), ("key", S), ("value", S), ("timestamp", TS))

FRIEND_EDGES = _schema(("src", S), ("dst", S))

DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

TABLES: dict[str, T.StructType] = {
    "shop_feed": SHOP_FEED,
    "products": PRODUCTS,
    "order_items": ORDER_ITEMS,
    "card_txns": CARD_TXNS,
    "watched_customers": WATCHED_CUSTOMERS,
    "lost_cards": LOST_CARDS,
    "trades": TRADES,
    "trips": TRIPS,
    "web_visits": WEB_VISITS,
    "wiki_feed": WIKI_FEED,
    "txn_changes": TXN_CHANGES,
    "friend_edges": FRIEND_EDGES,
    "documents": DOCUMENTS,
}

# A sales-transaction message as the shop producer writes it. Numbers are read
# as text first so that a wrong JSON type can be told apart from a missing field.
SALES_MESSAGE_FIELDS = [
    "transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity",
    "productBrand", "currency", "customerId", "transactionDate", "paymentMethod", "totalAmount",
]

# The row image of the captured payments table; the last three columns were added
# to the live table part-way through the feed.
CHANGE_ROW_FIELDS = [
    ("transaction_id", S), ("user_id", S), ("timestamp", L), ("amount", S), ("currency", S), ("city", S),
    ("country", S), ("merchant_name", S), ("payment_method", S), ("ip_address", S), ("voucher_code", S),
    ("affiliateid", S), ("modified_by", S), ("modified_at", L), ("change_info", S),
]
CHANGE_ROW = _schema(*CHANGE_ROW_FIELDS)

CHANGE_SOURCE = _schema(
    ("version", S), ("connector", S), ("name", S), ("ts_ms", L), ("snapshot", S), ("db", S),
    ("schema", S), ("table", S), ("txId", L), ("lsn", L),
)

CHANGE_ENVELOPE = _schema(
    ("before", CHANGE_ROW), ("after", CHANGE_ROW), ("source", CHANGE_SOURCE), ("op", S), ("ts_ms", L),
)

WIKI_META = _schema(
    ("uri", S), ("request_id", S), ("id", S), ("dt", S), ("domain", S), ("stream", S), ("topic", S),
    ("partition", I), ("offset", L),
)

WIKI_CHANGE = _schema(
    ("$schema", S), ("meta", WIKI_META), ("id", L), ("type", S), ("namespace", I), ("title", S),
    ("title_url", S), ("comment", S), ("timestamp", L), ("user", S), ("bot", B), ("notify_url", S),
    ("server_url", S), ("server_name", S), ("server_script_path", S), ("wiki", S), ("parsedcomment", S),
)
