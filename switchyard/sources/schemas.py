"""Declared schemas of the input tables.

Reading with a declared schema keeps the jobs independent of file metadata,
lets the reader skip schema inference on large folders, and makes a changed
upstream type fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
F64 = T.DoubleType()
I64 = T.LongType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TXN_LINES = _schema(
    ("customer_id", S),
    ("article_id", S),
    ("txn_date", D),
    ("division", S),
    ("district", S),
    ("amount", F64),
    ("quantity", F64),
    ("volume", F64),
    ("loaded_at", TS),
)

BASKET_LINES = _schema(
    ("basket_id", S),
    ("txn_date", D),
    ("site_id", S),
    ("customer_id", S),
    ("product_number", S),
    ("article_id", S),
    ("department_desc", S),
    ("category_desc", S),
    ("subcategory_desc", S),
    ("segment_desc", S),
    ("article_desc", S),
    ("promo_week_end", D),
    ("price_segment", S),
    ("lifestage", S),
    ("needs", S),
    ("division", S),
    ("amount", F64),
    ("volume", F64),
    ("quantity", F64),
    ("loaded_at", TS),
)

ARTICLE_ASSORTMENT = _schema(("article_id", S), ("assortment", S))

ASSORTMENT_HIERARCHY = _schema(("assortment", S), ("node", S), ("product_group", S))

PROMO_PLAN = _schema(
    ("product_number", S),
    ("family_id", S),
    ("family_desc", S),
    ("promo_start", D),
    ("promo_end", D),
    ("depth", F64),
    ("district", S),
    ("promo_flag", I64),
)

KEY_FAMILIES = _schema(("family_id", S))

PRODUCT_ATTRIBUTES = _schema(("product_number", S), ("subcategory", S))

NEEDS_SNAPSHOTS = _schema(("customer_id", I64), ("needs_code", S), ("snapshot_date", D))

NEEDS_NAMES = _schema(("needs_code", S), ("needs_group", S), ("banner", S))

PRICE_SEGMENT_HISTORY = _schema(
    ("customer_id", S), ("price_segment", S), ("valid_from", D), ("valid_to", D)
)

LIFESTAGE_HISTORY = _schema(
    ("customer_id", S), ("lifestage", S), ("valid_from", D), ("valid_to", D)
)

SCHEMAS: dict[str, T.StructType] = {
    "txn_lines": TXN_LINES,
    "basket_lines": BASKET_LINES,
    "article_assortment": ARTICLE_ASSORTMENT,
    "assortment_hierarchy": ASSORTMENT_HIERARCHY,
    "promo_plan": PROMO_PLAN,
    "key_families": KEY_FAMILIES,
    "product_attributes": PRODUCT_ATTRIBUTES,
    "needs_snapshots": NEEDS_SNAPSHOTS,
    "needs_names": NEEDS_NAMES,
    "price_segment_history": PRICE_SEGMENT_HISTORY,
    "lifestage_history": LIFESTAGE_HISTORY,
}
