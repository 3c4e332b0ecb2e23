"""JSON parsing and type validation.

Bodies are parsed into Spark's variant type and then cast to a declared schema. Unlike
``from_json``, this isolates errors: a field of the wrong type is null and others are unaffected.
Spark's cast would coerce an object to a string and ``"7"`` to an integer. To prevent this,
``extract_unvalidated`` reads strings as binary, to which only JSON strings can be cast, and leaves
integers as variants. ``checked`` then converts both to their declared types.
"""

from collections.abc import Collection
from secrets import token_hex

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Randomly generated per process so that no input body ends with it.
_END_SENTINEL = token_hex(16)
_PLACEHOLDER_TYPES = {StringType(): BinaryType(), LongType(): VariantType()}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure Spark to accept duplicate keys, which are valid JSON, and keep the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_with_sentinel(body: Column) -> Column:
    """Parse the body wrapped as ``[body, sentinel]``, for use with ``unwrap_document``.

    The parser stops after the first complete value. Wrapping forces it to consume the entire body,
    so trailing content is detected.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]')))


def unwrap_document(wrapped: Column) -> Column:
    """Return the parsed document, or null unless the body was exactly one JSON value."""
    is_complete = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return F.when(is_complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def _with_placeholder_types(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _with_placeholder_types(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_placeholder_types(schema.elementType))
    return _PLACEHOLDER_TYPES.get(schema, schema)


def extract_unvalidated(document: Column | str, path: str, schema: DataType) -> Column:
    """Extract ``path`` as ``schema``, using placeholder types for strings and integers."""
    return F.try_variant_get(
        document, path, _with_placeholder_types(schema).simpleString()
    )


def checked(value: Column, schema: DataType) -> Column:
    """Strictly cast an ``extract_unvalidated`` result to ``schema``.

    Type mismatches become null: ``7`` is not a string, and ``"7"`` and ``7.5`` are not integers.
    """
    if "variant" not in _with_placeholder_types(schema).simpleString():
        return value.cast(schema)
    if isinstance(schema, StructType):
        fields = (checked(value[f.name], f.dataType).alias(f.name) for f in schema)
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, ArrayType):
        return F.transform(value, lambda element: checked(element, schema.elementType))
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(schema))


def field(document: Column | str, path: str, schema: DataType) -> Column:
    """Extract ``path`` as ``schema``; null if the value is missing, null or of the wrong type."""
    return checked(extract_unvalidated(document, path, schema), schema)


def is_number_list(value: Column) -> Column:
    """Check whether a JSON array contains only numbers."""
    return value.cast("string").rlike(r"^\[[-+0-9.eE,]*\]$")


def leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of all non-struct fields."""
    paths = []
    for f in schema:
        is_struct = isinstance(f.dataType, StructType)
        paths += (
            [f"{f.name}.{path}" for path in leaf_paths(f.dataType)]
            if is_struct
            else [f.name]
        )
    return paths


def prune_schema(schema: StructType, paths: Collection[str]) -> StructType:
    """Prune ``schema`` to ``paths``, which must be a subset of its ``leaf_paths``."""
    if unknown_paths := sorted(set(paths) - set(leaf_paths(schema))):
        raise ValueError(
            f"there are no fields {unknown_paths}; choose among {leaf_paths(schema)}"
        )
    fields = []
    for f in schema:
        if nested_paths := [
            path.partition(".")[2] for path in paths if path.startswith(f"{f.name}.")
        ]:
            fields.append(StructField(f.name, prune_schema(f.dataType, nested_paths)))
        elif f.name in paths:
            fields.append(f)
    return StructType(fields)


def remove_array_entries(body: Column, key: str, positions: Column) -> Column:
    """Remove the entries at the 1-based ``positions`` from the array ``key`` of a JSON object.

    Values and array order are preserved. Keys are sorted and number formatting is normalized.
    """

    def filter_entries(name: Column, value: Column) -> Column:
        entries = value.cast("array<variant>")
        remaining = F.filter(
            entries, lambda _, index: ~F.array_contains(positions, index + 1)
        )
        return F.when(name == key, F.to_variant_object(remaining)).otherwise(value)

    return F.to_json(
        F.transform_values(
            F.parse_json(body).cast("map<string, variant>"), filter_entries
        )
    )
