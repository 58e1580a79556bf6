"""The retail model as data: feed layouts, cleansing rules, source tags and sentinels.

Everything the loaders need to know about the two sales channels lives here, so the
operators in ``strata.operators`` stay generic.
"""

from __future__ import annotations

import datetime as _dt

# Column order of the offline (store till) feed, as delivered.
OFFLINE_COLUMNS = [
    "customer_id", "gender", "marital_status", "transaction_id", "transaction_date",
    "product_id", "product_category", "quantity", "unit_price", "discount_applied",
    "day_of_week", "week_of_year", "month_of_year", "product_name", "product_brand",
    "product_stock", "product_material", "promotion_id", "promotion_type",
    "promotion_start_date", "promotion_end_date", "customer_zip_code", "customer_city",
    "customer_state", "store_zip_code", "store_city", "store_state", "date_of_birth",
    "payment_method", "delivery_id", "delivery_type", "delivery_status", "shipping_partner",
    "employee_salary", "membership_date", "store_location", "last_purchase_date",
    "total_sales", "product_manufacture_date", "product_expiry_date", "promotion_channel",
    "employee_name", "employee_position", "employee_hire_date",
]

# Column order of the online (web shop) feed, as delivered.
ONLINE_COLUMNS = [
    "customer_id", "gender", "marital_status", "transaction_id", "transaction_date",
    "product_id", "product_category", "quantity", "unit_price", "discount_applied",
    "day_of_week", "week_of_year", "month_of_year", "product_name", "product_brand",
    "product_stock", "product_material", "promotion_id", "promotion_type",
    "promotion_start_date", "promotion_end_date", "customer_zip_code", "customer_city",
    "customer_state", "customer_support_calls", "date_of_birth", "payment_method",
    "delivery_id", "delivery_type", "delivery_status", "shipping_partner", "membership_date",
    "website_address", "order_channel", "customer_support_method", "issue_status",
    "product_manufacture_date", "product_expiry_date", "total_sales", "promotion_channel",
    "last_purchase_date", "app_usage", "website_visits", "social_media_engagement",
    "engagement_id",
]

FEED_COLUMNS = {"offline": OFFLINE_COLUMNS, "online": ONLINE_COLUMNS}

# Lineage columns stamped on raw and clean rows, in table order.
LINEAGE_COLUMNS = ["insert_dt", "batch_id", "load_type", "source_file_name", "load_dts",
                   "source_row_num"]

# Cleansing modes.
TRIM, LOWER, TOKEN = "trim", "lower", "token"
DATE, TIMESTAMP = "date", "timestamp"
SIGNED_INT, UNSIGNED_INT, MONEY = "signed_int", "unsigned_int", "money"
PARSED_MODES = (DATE, TIMESTAMP, SIGNED_INT, UNSIGNED_INT, MONEY)

# Renames applied by cleansing: dates and times get a *_dt name.
CLEAN_RENAMES = {
    "transaction_date": "transaction_dt",
    "promotion_start_date": "promotion_start_dt",
    "promotion_end_date": "promotion_end_dt",
    "date_of_birth": "birth_of_dt",
    "membership_date": "membership_dt",
    "last_purchase_date": "last_purchase_dt",
    "product_manufacture_date": "product_manufacture_dt",
    "product_expiry_date": "product_expiry_dt",
}

_TYPED = {
    "transaction_date": TIMESTAMP, "promotion_start_date": TIMESTAMP,
    "promotion_end_date": TIMESTAMP, "last_purchase_date": TIMESTAMP,
    "product_manufacture_date": TIMESTAMP, "product_expiry_date": TIMESTAMP,
    "date_of_birth": DATE, "membership_date": DATE, "employee_hire_date": DATE,
    "quantity": SIGNED_INT,
    "week_of_year": UNSIGNED_INT, "month_of_year": UNSIGNED_INT, "product_stock": UNSIGNED_INT,
    "website_visits": UNSIGNED_INT, "customer_support_calls": UNSIGNED_INT,
    "unit_price": MONEY, "discount_applied": MONEY, "total_sales": MONEY,
    "employee_salary": MONEY,
}

# Offline keeps the case of its product, promotion and delivery ids; online lowers them.
_TEXT_MODES = {
    "offline": {
        "customer_zip_code": TRIM, "store_zip_code": TRIM, "product_id": TRIM,
        "promotion_id": TRIM, "delivery_id": TRIM,
        "customer_id": LOWER, "gender": LOWER, "transaction_id": LOWER,
    },
    "online": {
        "customer_zip_code": TRIM, "store_zip_code": TRIM,
        "customer_id": LOWER, "gender": LOWER, "transaction_id": LOWER,
        "engagement_id": LOWER, "product_id": LOWER, "promotion_id": LOWER,
        "delivery_id": LOWER,
    },
}


def clean_spec(channel: str) -> list[tuple[str, str, str]]:
    """(raw column, clean column, mode) for every feed column, in feed order."""
    modes = _TEXT_MODES[channel]
    out = []
    for c in FEED_COLUMNS[channel]:
        mode = _TYPED.get(c) or modes.get(c, TOKEN)
        out.append((c, CLEAN_RENAMES.get(c, c), mode))
    return out


# Source tags stamped by the mapping layer.
SOURCE_SYSTEM = {"offline": "sl_offline_retail", "online": "sl_online_retail"}
SOURCE_TABLE = {"offline": "src_offline_retail", "online": "src_online_retail"}
EMPLOYEE_FEED_TABLE = "src_offline_retail_employee_inc"

# Sentinels shared by every layer.
NA = "n.a."
UNKNOWN_ID = -1
LOW_DATE = _dt.date(1900, 1, 1)
LOW_TS = _dt.datetime(1900, 1, 1)
OPEN_END = _dt.datetime(9999, 12, 31, 23, 59, 59)

# The fixed run time every load stamps, so reruns produce identical tables.
DEFAULT_RUN_TS = _dt.datetime(2024, 7, 1)

# Batch of a file, from a fragment of its name.
BATCH_OF_FILE = [("_bulk_", 1, "bulk"), ("_inc_", 2, "incremental")]
