"""Schemas of the source and saved tables, and the model's feature order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_KEY = "sub_order_no"
SHIPMENT_KEY = "sub_order_num"
LABEL = "is_rto"

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and ``name=type`` pairs. An overridden column keeps its original position."""
    types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDER_FEED = schema(
    reason_for_credit_entry=TEXT,
    sub_order_no=TEXT,
    order_date=TEXT,
    customer_state=TEXT,
    product_name=TEXT,
    sku=TEXT,
    size=TEXT,
    quantity=BIGINT,
    supplier_listed_price=DOUBLE,
    supplier_discounted_price=DOUBLE,
)

SHIPMENT_FEED = schema(
    sub_order_num=TEXT,
    order_date=TEXT,
    order_status=TEXT,
    state=TEXT,
    pin=TEXT,
    gst_amount=DOUBLE,
    list_price=DOUBLE,
    shipping_charges_total=DOUBLE,
    price=DOUBLE,
)

CONSIGNMENT_FEED = schema(
    consignment_no=TEXT,
    sender_pincode=TEXT,
    receiver_pincode=TEXT,
    receiver_state=TEXT,
    receiver_address=TEXT,
    sender_date=TEXT,
    receive_date=TEXT,
    payment_mode=TEXT,
    price=DOUBLE,
    failed=BOOLEAN,
)

# CSV export feeds with an explicit schema. Other feeds use schema inference.
FEEDS = {
    "orders": ORDER_FEED,
    "shipments": SHIPMENT_FEED,
    "consignments": CONSIGNMENT_FEED,
}
TABLE_TO_FEED = {
    "order_lines": "orders",
    "shipments": "shipments",
    "consignments": "consignments",
}

TABLES = {
    "order_lines": schema(ORDER_FEED, loaded_at=TIMESTAMP),
    "shipments": schema(SHIPMENT_FEED, loaded_at=TIMESTAMP),
    "consignments": CONSIGNMENT_FEED,
    "csv_files": schema(
        file_id=BIGINT, file_name=TEXT, feed=TEXT, listed_at=TIMESTAMP, content=TEXT
    ),
    "score_requests": schema(request_id=BIGINT, received_at=TIMESTAMP, body=TEXT),
    "deployed_model": schema(
        feature=TEXT,
        feature_index=INT,
        mean_value=DOUBLE,
        scale_value=DOUBLE,
        coefficient=DOUBLE,
        categories=ArrayType(TEXT),
    ),
    "training_runs": schema(
        run_id=BIGINT,
        session_id=BIGINT,
        model_name=TEXT,
        started_at=TIMESTAMP,
        status=TEXT,
        params=TEXT,
    ),
    "holdout_scores": schema(
        run_id=BIGINT, sub_order_no=TEXT, is_rto=INT, probability=DOUBLE
    ),
    "postal_districts": schema(pin_prefix=TEXT, city=TEXT, state=TEXT),
}

LABELED_ORDERS = schema(
    ORDER_FEED,
    order_status=TEXT,
    pin=TEXT,
    delivery_state=TEXT,
    gst_amount=DOUBLE,
    list_price=DOUBLE,
    shipping_charges_total=DOUBLE,
    final_price=DOUBLE,
    forward_order_date=TEXT,
    is_rto=INT,
)

CALENDAR_FEATURES = schema(
    day_of_week=INT,
    day_of_month=INT,
    month=INT,
    is_weekend=INT,
    is_month_start=INT,
    is_month_end=INT,
)
PLACE_FEATURES = schema(
    pin_prefix=TEXT,
    is_metro=INT,
    state_clean=TEXT,
    pin_rto_rate=DOUBLE,
    pin_order_count=BIGINT,
    state_rto_rate=DOUBLE,
    state_order_count=BIGINT,
)
PRICE_FEATURES = schema(
    price_per_unit=DOUBLE,
    discount_amount=DOUBLE,
    discount_pct=DOUBLE,
    shipping_to_price_ratio=DOUBLE,
    price_category=TEXT,
)
ADDRESS_FEATURES = schema(
    has_valid_pincode=INT, has_state=INT, address_quality_score=DOUBLE
)
PRODUCT_FEATURES = schema(
    product_rto_rate=DOUBLE, product_order_count=BIGINT, product_length=INT
)

DERIVED_FEATURES = schema(
    CALENDAR_FEATURES,
    PLACE_FEATURES,
    PRICE_FEATURES,
    ADDRESS_FEATURES,
    PRODUCT_FEATURES,
)
ORDER_FEATURES = schema(LABELED_ORDERS, DERIVED_FEATURES, order_date=DATE)

# Model inputs, in feature vector order.
NUMERIC_INPUTS = (
    "day_of_week",
    "day_of_month",
    "month",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "is_metro",
    "pin_rto_rate",
    "state_rto_rate",
    "pin_order_count",
    "state_order_count",
    "quantity",
    "list_price",
    "final_price",
    "shipping_charges_total",
    "price_per_unit",
    "discount_amount",
    "discount_pct",
    "shipping_to_price_ratio",
    "has_valid_pincode",
    "has_state",
    "address_quality_score",
    "product_rto_rate",
    "product_order_count",
    "product_length",
)
CATEGORY_INPUTS = ("price_category", "state_clean")
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORY_INPUTS
# Split the inputs at the first product history feature.
EARLY_INPUTS = MODEL_INPUTS[: MODEL_INPUTS.index("product_rto_rate")]
LATE_INPUTS = MODEL_INPUTS[len(EARLY_INPUTS) :]
INTEGER_INPUTS = tuple(
    name for name in NUMERIC_INPUTS if ORDER_FEATURES[name].dataType != DOUBLE
)

CATEGORY_CODES = tuple(f"{name}_encoded" for name in CATEGORY_INPUTS)
MATRIX_FEATURES = NUMERIC_INPUTS + CATEGORY_CODES
