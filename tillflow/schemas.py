"""Schemas for the warehouse inputs and the topics between its layers.

Timestamps in business records are strings in the shop's local time zone. ``seq`` is a row's
arrival order and ``received_at`` is the time it arrived on its topic.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(26, 2)
ROW_IMAGE = MapType(TEXT, TEXT)

# Optional column holding a row's offset in its file or Kafka partition. It distinguishes otherwise
# identical rows and, unlike a random number, is deterministic across task retries.
POSITION_COLUMN = "position"

# Deduplication key: equal for duplicate deliveries of the same message, and unique otherwise.
DEDUP_KEY_COLUMN = "_identity"


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Project ``schema`` to the named fields, so that a job parses only what it needs."""
    return StructType([schema[name] for name in names])


def omit(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# Clickstream log

LOG_LINE = struct(seq=LONG, line=TEXT, received_at=TIMESTAMP)

COMMON = struct(
    ar=TEXT, ba=TEXT, ch=TEXT, is_new=TEXT, md=TEXT, os=TEXT, uid=TEXT, vc=TEXT
)
LAUNCH = struct(
    entry=TEXT,
    loading_time=LONG,
    open_ad_id=LONG,
    open_ad_ms=LONG,
    open_ad_skip_ms=LONG,
)
PAGE = struct(
    page_id=TEXT,
    last_page_id=TEXT,
    during_time=LONG,
    item=TEXT,
    item_type=TEXT,
    source_type=TEXT,
)
DISPLAYS = ArrayType(
    struct(display_type=TEXT, item=TEXT, item_type=TEXT, display_order=INT, pos_id=INT)
)
ACTIONS = ArrayType(struct(action_id=TEXT, item=TEXT, item_type=TEXT, ts=LONG))

# Raw log record as sent by clients. ``ts`` remains a string until the record is validated.
CLIENT_RECORD = struct(
    common=struct(COMMON, mid=TEXT),
    start=LAUNCH,
    page=PAGE,
    displays=ArrayType(
        struct(display_type=TEXT, item=TEXT, item_type=TEXT, order=INT, pos_id=INT)
    ),
    actions=ACTIONS,
    err=TEXT,
    ts=TEXT,
)

PAGE_VIEW = struct(
    seq=LONG,
    mid=TEXT,
    common=COMMON,
    page=PAGE,
    displays=DISPLAYS,
    actions=ACTIONS,
    err=TEXT,
    ts=LONG,
    received_at=TIMESTAMP,
)

SEARCH_WORD = struct(word=TEXT)

# Change data capture (CDC)

CAPTURED_CHANGE = struct(
    seq=LONG,
    topic=TEXT,
    op=TEXT,
    before_json=TEXT,
    after_json=TEXT,
    received_at=TIMESTAMP,
)

CHANGE_ENVELOPE = struct(
    database=TEXT,
    tableName=TEXT,
    data=ROW_IMAGE,
    before=ROW_IMAGE,
    type=TEXT,
    snapshot=BOOLEAN,
    seq=LONG,
    received_at=TIMESTAMP,
)

RULE_CHANGE = struct(
    seq=LONG,
    op=TEXT,
    source_table=TEXT,
    operate_type=TEXT,
    sink_type=TEXT,
    sink_table=TEXT,
    sink_columns=TEXT,
    sink_pk=TEXT,
    sink_extend=TEXT,
)

# Facts. ``feight_fee`` (freight fee) matches the misspelling in the source database.

ORDER = struct(
    id=LONG,
    province_id=LONG,
    user_id=LONG,
    order_status=TEXT,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    create_time=TEXT,
    expire_time=TEXT,
    operate_time=TEXT,
    received_at=TIMESTAMP,
)

ORDER_DETAIL = struct(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    sku_num=LONG,
    sku_name=TEXT,
    order_price=MONEY,
    split_total_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    create_time=TEXT,
    received_at=TIMESTAMP,
)

PAYMENT = struct(
    id=LONG,
    order_id=LONG,
    user_id=LONG,
    total_amount=MONEY,
    subject=TEXT,
    payment_type=TEXT,
    create_time=TEXT,
    callback_time=TEXT,
    received_at=TIMESTAMP,
)

SKU_ACTION = struct(
    id=LONG,
    kind=TEXT,
    user_id=LONG,
    sku_id=LONG,
    order_id=LONG,
    sku_num=LONG,
    refund_amount=MONEY,
    appraise=TEXT,
    create_time=TEXT,
    received_at=TIMESTAMP,
)

# Dimensions

USER = struct(id=LONG, gender=TEXT, birthday=TEXT)
SKU = struct(
    id=LONG, sku_name=TEXT, price=MONEY, spu_id=LONG, tm_id=LONG, category3_id=LONG
)
PROVINCE = struct(id=LONG, name=TEXT, area_code=TEXT, iso_code=TEXT, iso_3166_2=TEXT)
SPU = struct(id=LONG, spu_name=TEXT)
TRADEMARK = struct(id=LONG, tm_name=TEXT)
CATEGORY = struct(id=LONG, name=TEXT)
LOOKUP = struct(PROVINCE, dim=TEXT)

# Denormalized wide tables

ORDER_WIDE = struct(
    detail_id=LONG,
    order_id=LONG,
    sku_id=LONG,
    sku_num=LONG,
    province_id=LONG,
    user_id=LONG,
    order_price=MONEY,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    split_feight_fee=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    split_total_amount=MONEY,
    order_status=TEXT,
    create_time=TEXT,
    expire_time=TEXT,
    operate_time=TEXT,
    create_date=TEXT,
    create_hour=TEXT,
    sku_name=TEXT,
    user_gender=TEXT,
    user_age=INT,
    province_name=TEXT,
    province_area_code=TEXT,
    province_iso_code=TEXT,
    province_3166_2_code=TEXT,
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    spu_name=TEXT,
    tm_name=TEXT,
    category3_name=TEXT,
)

PAYMENT_WIDE = struct(
    struct(
        payment_id=LONG,
        subject=TEXT,
        payment_type=TEXT,
        payment_create_time=TEXT,
        callback_time=TEXT,
    ),
    StructType(
        [
            (
                StructField("order_create_time", TEXT)
                if field.name == "create_time"
                else field
            )
            for field in omit(
                ORDER_WIDE, "expire_time", "operate_time", "create_date", "create_hour"
            )
        ]
    ),
)
