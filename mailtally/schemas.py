"""Explicit schemas for the input tables and the report. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_struct(base: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``base`` with ``fields`` appended."""
    return StructType([*base, *build_struct(**fields)])


EVENTS = build_struct(
    event_id=LONG,
    metric_id=STRING,
    profile_id=STRING,
    event_time=TIMESTAMP,
    message=STRING,
    attributed_message=STRING,
    attributed_flow=STRING,
    flow=STRING,
    bounce_type=STRING,
    value=AMOUNT,
    conversion_count=LONG,
    recorded_at=TIMESTAMP,
)

PROFILES = build_struct(
    profile_id=STRING,
    consent=STRING,
    consent_timestamp=STRING,
    email=STRING,
    title=STRING,
    location=build_struct(city=STRING, country=STRING),
    created=TIMESTAMP,
    updated=TIMESTAMP,
)

# The columns of the report table, in their published order.
REPORT = build_struct(
    date=STRING,
    title=STRING,
    open_rate=DOUBLE,
    click_rate=DOUBLE,
    unsubscribed_rate=DOUBLE,
    bounce_rate=DOUBLE,
    delivery_rate=DOUBLE,
    conversion_rate=DOUBLE,
    revenue_per_email=DOUBLE,
    product_purchase_rate=DOUBLE,
    average_order_value=DOUBLE,
    new_subscribers=LONG,
    subscriber_counts=LONG,
)
REPORT_KEY = ["date", "title"]
REPORT_MEASURES = [name for name in REPORT.names if name not in REPORT_KEY]


def _build_response_schema(**request: DataType) -> StructType:
    """Build a landed API response schema: ID, request parameters, fetch time and JSON body."""
    return build_struct(response_id=LONG, **request, fetched_at=TIMESTAMP, body=STRING)


INPUT_SCHEMAS = {
    "email_events": EVENTS,
    "metric_catalog": build_struct(metric_id=STRING, name=STRING, position=LONG),
    "profile_snapshot": PROFILES,
    "segment_catalog": build_struct(segment_id=STRING, name=STRING, profile_count=LONG),
    "segment_members": build_struct(segment_id=STRING, profile_id=STRING),
    "report_history": REPORT,
    "report_batches": extend_struct(REPORT, batch_id=LONG),
    "metric_pages": _build_response_schema(run_date=DATE),
    "profile_pages": _build_response_schema(
        run_date=DATE, segment_id=STRING, crawl_id=LONG, page_link=STRING
    ),
    "segment_pages": _build_response_schema(run_date=DATE, segment_id=STRING),
    "aggregate_responses": _build_response_schema(
        run_date=DATE,
        metric_id=STRING,
        request=STRING,
        measurement=STRING,
        by_fields=ArrayType(STRING),
    ),
    "timeline_pages": _build_response_schema(metric_id=STRING),
}

LANDED_TABLES = tuple(
    name for name, schema in INPUT_SCHEMAS.items() if "body" in schema.names
)
# All landed table columns except the body, followed by the subset that describes the request.
FETCH_METADATA = build_struct(
    **{
        f.name: f.dataType
        for name in LANDED_TABLES
        for f in INPUT_SCHEMAS[name]
        if f.name != "body"
    }
)
REQUEST_COLUMNS = [
    name for name in FETCH_METADATA.names if name not in ("response_id", "fetched_at")
]
