"""Parse the platform's raw JSON responses into rows, keeping errors separate from valid data.

Each reader parses a body once and returns *validated rows*: one per item in the response's list,
with a ``reason`` that is null for valid items. A response that is invalid as a whole yields one row
with ``item_no`` 0 and its ``body``. ``filter_valid_rows`` and ``get_quarantine_rows`` split the
valid rows from the invalid ones.

Every reader also accepts the output of ``parse_responses`` and returns the same rows for it. In
that case it selects only the nested fields it needs, so the Parquet scan can prune the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from mailtally.functions import documents
from mailtally.functions.documents import (
    field,
    is_number_list,
    parse_json_with_sentinel,
    unwrap_document,
)
from mailtally.schemas import (
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    extend_struct,
    build_struct,
)

# JSON paths to the item list in page and aggregate responses, and to the record in a detail response.
PAGE_ITEMS_PATH = "$.data"
AGGREGATE_ITEMS_PATH = "$.data.attributes.data"
DETAIL_RECORD_PATH = "$.data.attributes"

_VARIANT = VariantType()
_CONSENT_FIELDS = [
    f"subscriptions.email.marketing.{name}" for name in ("consent", "consent_timestamp")
]

NAMED_ITEM = build_struct(id=STRING, attributes=build_struct(name=STRING))
PROFILE_ATTRIBUTES = build_struct(
    title=STRING,
    email=STRING,
    location=build_struct(city=STRING, country=STRING),
    created=STRING,
    updated=STRING,
    subscriptions=build_struct(
        email=build_struct(
            marketing=build_struct(consent=STRING, consent_timestamp=STRING)
        )
    ),
)
SEGMENT_DETAIL = build_struct(profile_count=LONG)
AGGREGATE_ITEM = build_struct(
    dimensions=ArrayType(STRING), measurements=MapType(STRING, _VARIANT)
)
TIMELINE_ITEM = build_struct(statistic_id=STRING, timestamp=LONG, conversion_count=LONG)
TIMELINE_HEAD = build_struct(timestamp=LONG, conversion_count=LONG)

_PARSED_ITEM_SCHEMAS = {
    "metric_pages": NAMED_ITEM,
    "profile_pages": build_struct(id=STRING, attributes=PROFILE_ATTRIBUTES),
    "segment_pages": NAMED_ITEM,
    "aggregate_responses": build_struct(
        dimensions=ArrayType(STRING),
        figures=ArrayType(DOUBLE),
        all_numbers=BooleanType(),
    ),
    "timeline_pages": TIMELINE_ITEM,
}
_PARSED_SCALAR_FIELDS = {
    "next_link": STRING,
    "stated_count": LONG,
    "profile_count": LONG,
}

_FAULT_REASON_SQL = r"""case
    when items is not null then null
    when body is null or body not rlike r'[^ \t\r\n]' then 'empty'
    when document is null then 'malformed'
    else 'no_data'
end"""

QUARANTINE_SCHEMA = build_struct(
    source=STRING,
    response_id=LONG,
    item_no=INT,
    run_date=DATE,
    request=STRING,
    fetched_at=TIMESTAMP,
    reason=STRING,
    body=STRING,
)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "body")


def get_quarantine_rows(validated_df: DataFrame, source: str) -> DataFrame:
    """Return the invalid rows of the ``source`` table in the quarantine schema."""
    invalid_df = validated_df.filter(F.col("reason").isNotNull())
    return invalid_df.withColumn("source", F.lit(source)).to(QUARANTINE_SCHEMA)


def with_faults(validated_df: DataFrame, source: str) -> DataFrame:
    """Add a ``fault`` struct holding each invalid row's quarantine record, or null if valid."""
    columns = {name: F.col(name) for name in validated_df.columns} | {
        "source": F.lit(source)
    }
    fields = (
        columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in QUARANTINE_SCHEMA
    )
    return validated_df.withColumn(
        "fault", F.when(F.col("reason").isNotNull(), F.struct(*fields))
    )


def _extract_field(path: str, schema: DataType) -> Column:
    return documents.extract_unvalidated("document", path, schema)


def _has_array(path: str) -> Column:
    return _extract_field(path, ArrayType(_VARIANT)).isNotNull()


def _is_parsed(responses: DataFrame) -> bool:
    return "items" in responses.columns


def _with_document(responses: DataFrame, items: Column) -> DataFrame:
    """Add the parsed ``document``, its ``items``, and a ``fault`` reason when those are null."""
    documents.allow_duplicate_json_keys(responses.sparkSession)
    return (
        responses.withColumn("framed", parse_json_with_sentinel(F.col("body")))
        .withColumn("document", unwrap_document(F.col("framed")))
        .withColumn("items", items)
        .withColumn("fault", F.expr(_FAULT_REASON_SQL))
    )


def _explode_and_validate(
    responses: DataFrame, items: Column, schema: DataType | None = None
) -> DataFrame:
    """Explode ``items`` into one row per ``item``. A null array means the payload is missing.

    Pass ``schema`` to validate and type items that come from ``extract_unvalidated``.
    """
    payload_cols = "body", "fault", "items", *_PARSED_SCALAR_FIELDS
    request_cols = [
        column for column in responses.columns if column not in payload_cols
    ]
    if _is_parsed(responses):
        parsed_df = responses.withColumn("items", items)
    else:
        parsed_df = _with_document(responses, items)
    # The reason deliberately depends on the generator output. A filter on the fault alone would be
    # pushed down below the parsing step and parse every body a second time.
    validated_df = (
        parsed_df.withColumn("body", F.expr("nvl2(fault, body, null)"))
        .selectExpr(
            *request_cols, "fault", "body", "posexplode_outer(items) as (index, item)"
        )
        .filter("index is not null or fault is not null")
        .selectExpr(
            *request_cols,
            "item",
            "coalesce(index + 1, 0) as item_no",
            "if(index is null, fault, null) as reason",
            "body",
        )
    )
    if schema is None:
        return validated_df
    return validated_df.withColumn("item", documents.checked(F.col("item"), schema))


def _build_struct_expr(schema: StructType, leaf_exprs: Iterator[str]) -> str:
    """Build a ``named_struct`` expression for ``schema``, consuming ``leaf_exprs`` in order."""
    fields = (
        f"'{f.name}', "
        + (
            _build_struct_expr(f.dataType, leaf_exprs)
            if isinstance(f.dataType, StructType)
            else next(leaf_exprs)
        )
        for f in schema
    )
    return f"named_struct({', '.join(fields)})"


def _validate_page_items(pages: DataFrame, item_schema: StructType) -> DataFrame:
    """Explode and validate each page's items, reading only the fields in ``item_schema``."""
    if not _is_parsed(pages):
        return _explode_and_validate(
            pages, _extract_field(PAGE_ITEMS_PATH, ArrayType(item_schema)), item_schema
        )
    paths = documents.leaf_paths(item_schema)
    if paths == documents.leaf_paths(pages.schema["items"].dataType.elementType):
        return _explode_and_validate(pages, F.col("items"))
    # Spark does not prune nested fields below a generator, so read each leaf as a separate array.
    leaf_cols = (
        F.col(f"items.{path}").alias(f"leaf_{i}") for i, path in enumerate(paths)
    )
    struct_expr = _build_struct_expr(
        item_schema, (f"item.leaf_{i}" for i in range(len(paths)))
    )
    return _explode_and_validate(pages, F.arrays_zip(*leaf_cols)).withColumn(
        "item", F.expr(struct_expr)
    )


def _validate_single_item(
    responses: DataFrame, is_valid: Column, raw_item: Column, parsed_item: Column
) -> DataFrame:
    """Validate single-item responses, using ``raw_item``, or ``parsed_item`` if already parsed."""
    if _is_parsed(responses):
        return _explode_and_validate(
            responses, F.when(F.isnull("fault"), F.array(parsed_item))
        )
    return _explode_and_validate(responses, F.when(is_valid, F.array(raw_item)))


def _flag_invalid_rows(validated_df: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching condition, unless it is already set."""
    reasons = (F.when(condition, reason) for reason, condition in conditions.items())
    return validated_df.withColumn("reason", F.coalesce("reason", *reasons))


def named_items(pages: DataFrame) -> DataFrame:
    """Parse the ``id`` and ``name`` of each item on metric or segment list pages."""
    items_df = _validate_page_items(pages, NAMED_ITEM).select(
        "*", "item.id", "item.attributes.name"
    )
    return _flag_invalid_rows(items_df, no_id=F.col("id").isNull()).drop("item")


def parse_profiles(pages: DataFrame, *attributes: str) -> DataFrame:
    """Parse profile or member pages, selecting the given leaf paths of ``PROFILE_ATTRIBUTES``."""
    selected_fields = (
        {"attributes": documents.prune_schema(PROFILE_ATTRIBUTES, attributes)}
        if attributes
        else {}
    )
    items_df = _validate_page_items(
        pages.drop("crawl_id", "page_link"), build_struct(id=STRING, **selected_fields)
    ).selectExpr(
        "*",
        "item.id as profile_id",
        *(f"item.attributes.{path}" for path in attributes),
    )
    return _flag_invalid_rows(items_df, no_id=F.col("profile_id").isNull()).drop("item")


def consent_items(pages: DataFrame) -> DataFrame:
    """Parse profiles with their marketing consent status and timestamp."""
    return parse_profiles(pages, *_CONSENT_FIELDS)


def profile_items(pages: DataFrame) -> DataFrame:
    """Parse the full profile listing, with ``title`` and the consent fields."""
    return parse_profiles(pages, "title", *_CONSENT_FIELDS)


def member_items(pages: DataFrame) -> DataFrame:
    """Parse segment member lists, with ``email``, ``country`` and the consent fields."""
    return parse_profiles(pages, "email", "location.country", *_CONSENT_FIELDS)


def filter_listing_pages(pages: DataFrame) -> DataFrame:
    """Return the responses that list all profiles or all segments."""
    return pages.filter(F.col("segment_id").isNull())


def filter_per_segment_pages(pages: DataFrame) -> DataFrame:
    """Return the responses scoped to one segment: its member pages or detail document."""
    return pages.filter(F.col("segment_id").isNotNull())


def _has_detail() -> Column:
    return _extract_field(DETAIL_RECORD_PATH, SEGMENT_DETAIL).isNotNull()


def _profile_count() -> Column:
    return field("document", f"{DETAIL_RECORD_PATH}.profile_count", LONG)


def _next_link() -> Column:
    # Read a non-string link as JSON text, so it shows up as broken pagination, not as the last page.
    return F.nullif(
        _extract_field("$.links.next", _VARIANT).try_cast(STRING), F.lit("")
    )


def _extract_series(row: Column) -> Column:
    """Extract the dimensions and requested measurement series from an unvalidated aggregate row."""
    series = F.try_element_at(row["measurements"], F.col("measurement"))
    typed_row = F.struct(
        documents.checked(row["dimensions"], ArrayType(STRING)).alias("dimensions"),
        field(series, "$", ArrayType(DOUBLE)).alias("figures"),
        is_number_list(series).alias("all_numbers"),
    )
    return F.when(row.isNotNull(), typed_row)


def segment_items(responses: DataFrame) -> DataFrame:
    """Parse segment list items and, where ``segment_id`` is set, each detail's profile count."""
    per_segment_df = filter_per_segment_pages(responses)
    details_df = _validate_single_item(
        per_segment_df, _has_detail(), _profile_count(), F.col("profile_count")
    )
    return named_items(filter_listing_pages(responses)).unionByName(
        details_df.withColumnRenamed("item", "profile_count"), allowMissingColumns=True
    )


def aggregate_items(responses: DataFrame) -> DataFrame:
    """Parse each aggregate row's ``dimensions`` and the requested measurement's ``figures``."""
    if _is_parsed(responses):
        items_df = _explode_and_validate(responses, F.col("items"))
    else:
        items_df = _explode_and_validate(
            responses, _extract_field(AGGREGATE_ITEMS_PATH, ArrayType(AGGREGATE_ITEM))
        )
        items_df = items_df.withColumn("item", _extract_series(F.col("item")))
    return _flag_invalid_rows(
        items_df.select("*", "item.dimensions", "item.figures"),
        not_object=F.col("item").isNull(),
        no_dimensions=F.col("dimensions").isNull(),
        no_measurement=F.col("figures").isNull(),
        bad_number=~F.col("item.all_numbers"),
    ).drop("item")


def timeline_items(pages: DataFrame) -> DataFrame:
    """Parse timeline pages into one row per entry."""
    items_df = _validate_page_items(pages, TIMELINE_ITEM).select("*", "item.*")
    return _flag_invalid_rows(items_df, not_object=F.col("item").isNull()).drop("item")


def timeline_page_heads(pages: DataFrame) -> DataFrame:
    """Extract each timeline page's ``stated_count`` and first entry."""
    raw_item = F.struct(
        field("document", "$.count", LONG).alias("stated_count"),
        field("document", f"{PAGE_ITEMS_PATH}[0]", TIMELINE_HEAD).alias("head"),
    )
    parsed_item = F.struct("stated_count", F.get("items", 0).alias("head"))
    heads_df = _validate_single_item(
        pages, _has_array(PAGE_ITEMS_PATH), raw_item, parsed_item
    )
    heads_df = heads_df.select(
        "*", "item.stated_count", *(f"item.head.{f.name}" for f in TIMELINE_HEAD)
    )
    return _flag_invalid_rows(
        heads_df,
        no_count=F.col("stated_count").isNull(),
        no_head=F.col("timestamp").isNull(),
    ).drop("item")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract each page's ``next_link``, which is null on the last page."""
    links_df = _validate_single_item(
        pages, _has_array(PAGE_ITEMS_PATH), _next_link(), F.col("next_link")
    )
    return links_df.withColumnRenamed("item", "next_link")


def _payload_size(source: str) -> Column:
    """Return a response's item count: 1 for a segment detail, null for an invalid response."""
    path = AGGREGATE_ITEMS_PATH if source == "aggregate_responses" else PAGE_ITEMS_PATH
    size = F.array_size(_extract_field(path, ArrayType(_VARIANT)))
    if source == "segment_pages":
        return F.when(F.isnull("segment_id"), size).when(_has_detail(), 1)
    return size


def validate_responses(responses: DataFrame, source: str) -> DataFrame:
    """Return one validated row per response in the ``source`` table, without validating items."""
    is_valid = _payload_size(source).isNotNull()
    return _validate_single_item(responses, is_valid, F.lit(True), F.lit(True)).drop(
        "item"
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add a failure ``reason`` or, if valid, an ``items`` count to responses of any ``source``."""
    sizes = (
        F.when(F.col("source") == source, _payload_size(source))
        for source in _PARSED_ITEM_SCHEMAS
    )
    validated_df = _with_document(responses, F.coalesce(*sizes))
    return validated_df.withColumn("reason", F.col("fault")).drop(
        "framed", "document", "fault"
    )


def parsed_schema(source: str) -> StructType:
    """Return the output schema of ``parse_responses`` for the ``source`` table."""
    items_type = ArrayType(_PARSED_ITEM_SCHEMAS[source])
    return extend_struct(
        INPUT_SCHEMAS[source], fault=STRING, items=items_type, **_PARSED_SCALAR_FIELDS
    )


def parse_responses(responses: DataFrame, source: str) -> DataFrame:
    """Parse each response into typed, nested columns covering every field the readers use.

    The raw ``body`` is retained only for responses with a ``fault``.
    """
    if source == "aggregate_responses":
        items = F.transform(
            _extract_field(AGGREGATE_ITEMS_PATH, ArrayType(AGGREGATE_ITEM)),
            _extract_series,
        )
    else:
        items = field(
            "document", PAGE_ITEMS_PATH, ArrayType(_PARSED_ITEM_SCHEMAS[source])
        )
    typed_cols = {
        "body": F.expr("nvl2(fault, body, null)"),
        "items": F.when(F.isnull("fault"), items),
        "next_link": _next_link(),
        "stated_count": field("document", "$.count", LONG),
        "profile_count": _profile_count(),
    }
    validated_df = _with_document(responses, _payload_size(source))
    return validated_df.withColumns(typed_cols).drop("framed", "document")
