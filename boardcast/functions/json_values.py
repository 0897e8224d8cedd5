"""Typed accessors for JSON values stored as variants.

A variant preserves distinctions that ``from_json`` with a schema loses: a missing key is SQL null
while a JSON null is not, and ``5`` differs from ``"5"``. The ``as_*`` functions return null for
values of an unsupported type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?\d+\z"
PLAIN_INTEGERS_PATTERN = r"^\[[-\d,]+\]\z"


def parse_json_with_checksum(text: Column) -> Column:
    """Parse ``[text, md5(text)]`` as a variant; unwrap it with :func:`extract_validated_json`.

    Spark's parser stops after the first JSON value and ignores trailing content. With this
    wrapper, the checksum is the second element only if the text is exactly one JSON value.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )


def extract_validated_json(wrapped: Column, text: Column) -> Column:
    """Unwrap :func:`parse_json_with_checksum` output; null unless ``text`` is strict JSON."""
    checksum_matches = F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text)
    return F.when(checksum_matches, F.try_variant_get(wrapped, "$[0]", "variant"))


def get_json_field(value: Column, path: str) -> Column:
    """Return the value at a case-sensitive dotted path, or SQL null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_object(value: Column) -> Column:
    """Return whether the value is a non-null JSON object."""
    # Only objects can be cast to a struct; the dummy field avoids reading any real members.
    return value.try_cast("struct<_: variant>").isNotNull()


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string. Numbers are not coerced."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Convert a whole number, optionally signed digit string or boolean to a 64-bit integer."""
    variant_type = F.schema_of_variant(value)
    json_text = F.to_json(value)
    text = value.cast("string")
    number = value.try_cast("double")
    # Fast path for plain integers: serializing a variant is much cheaper than casting it.
    return (
        F.when(json_text.rlike(INTEGER_PATTERN), json_text.try_cast("long"))
        .when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
        .when(variant_type == "BOOLEAN", value.try_cast("long"))
        .when(
            (variant_type == "DOUBLE")
            & (number == F.rint(number))
            & (number < 2.0**63),
            number.try_cast("long"),
        )
    )


def as_integers(value: Column) -> Column:
    """Convert a JSON array to integers; null if :func:`as_integer` rejects any element.

    Arrays of plain integers are parsed in bulk; all others are converted element by element.
    """
    json_text = F.to_json(value)
    bulk_parsed = F.split(F.btrim(json_text, F.lit("[]")), ",").try_cast("array<long>")
    elementwise_parsed = F.transform(value.try_cast("array<variant>"), as_integer)
    items = F.when(json_text.rlike(PLAIN_INTEGERS_PATTERN), bulk_parsed).otherwise(
        elementwise_parsed
    )
    # Filter a one-element wrapper array so `items` is evaluated once for both check and result.
    return F.get(F.filter(F.array(items), lambda arr: F.forall(arr, F.isnotnull)), 0)
