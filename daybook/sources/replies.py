"""Strict parsing of reply bodies into the response schema.

By default ``from_json`` accepts single quotes, ignores content after the first value and coerces
any value into a string field. Each of these would let a malformed reply pass validation.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from daybook.functions.measures import typed_measure
from daybook.schemas import (
    BOOLEAN,
    DATE,
    MEASURES,
    RESPONSE_SCHEMA,
    RESPONSE_METADATA,
    STRING,
    struct,
)
from daybook.sources.responses import (
    check_measure_arrays,
    measure_arrays,
    check_response,
)

_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Parse string fields as variants to preserve their original JSON type.
_TEXT_FIELDS = [field.name for field in RESPONSE_SCHEMA if field.dataType == STRING]
_FIELDS = {
    f.name: VariantType() if f.name in _TEXT_FIELDS else f.dataType
    for f in RESPONSE_SCHEMA
}

# Wrap the body in an array, followed by a sentinel with a random field name that no body can
# predict. The sentinel is the second element only if the body is exactly one JSON value.
_SENTINEL_FIELD = f"end_{uuid.uuid4().hex}"
_OPENING = f'{{"{_SENTINEL_FIELD}":['
_CLOSING = f',{{"{_SENTINEL_FIELD}":true}}]}}'
_ENVELOPE_SCHEMA = struct(
    **{
        _SENTINEL_FIELD: ArrayType(struct(**_FIELDS, **{_SENTINEL_FIELD: BOOLEAN})),
        _CORRUPT_RECORD_COLUMN: STRING,
    }
)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse the JSON in ``body``, adding a ``parsed`` flag, the metadata columns and ``daily``.

    ``parsed`` is true if the body is one complete object whose known fields are each absent, null
    or of their declared type. Otherwise the other new columns are null. A ``location_id`` in the
    body is type-checked but never used, because the row already identifies the requested location.
    """
    elements = F.col("_envelope")[_SENTINEL_FIELD]
    fields = F.get(elements, 0)
    is_single_value = F.get(elements, 1)[_SENTINEL_FIELD].isNotNull()
    matches_schema = (
        is_single_value
        & fields.isNotNull()
        & F.col("_envelope")[_CORRUPT_RECORD_COLUMN].isNull()
    )
    for name in _TEXT_FIELDS:
        matches_schema &= fields[name].isNull() | F.schema_of_variant(
            fields[name]
        ).isin("STRING", "VOID")

    def extract_field(name: str) -> Column:
        value = fields[name].cast("string") if name in _TEXT_FIELDS else fields[name]
        return F.when(F.col("parsed"), value)

    envelope_json = F.concat(F.lit(_OPENING), "body", F.lit(_CLOSING))
    return (
        replies.withColumn(
            "_envelope",
            F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("parsed", matches_schema)
        .withColumns(
            {name: extract_field(name) for name in (*RESPONSE_METADATA, "daily")}
        )
        .drop("_envelope")
    )


def judge_replies(outcomes: DataFrame) -> DataFrame:
    """Parse and validate fetch outcomes, adding a ``verdict``: ``VALID`` or the failure reason."""
    return parse_replies(outcomes).withColumn(
        "verdict", _unless_unparsed(check_response())
    )


def judge_dated_replies(outcomes: DataFrame) -> DataFrame:
    """Like ``judge_replies``, but validate against the ``dates`` array, which may have gaps."""
    dates = F.from_json("body", struct(dates=ArrayType(DATE)))["dates"]
    has_valid_dates = F.array_size(
        F.array_distinct(F.array_compact("dates"))
    ) == F.array_size("dates")
    validation_result = F.when(
        has_valid_dates, check_measure_arrays(F.array_size("dates"))
    ).otherwise("bad_dates")
    parsed_df = parse_replies(outcomes).withColumn("dates", dates)
    return parsed_df.withColumn("verdict", _unless_unparsed(validation_result))


def explode_reply_days(valid_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid dated replies into one row per ``date``, with measures and ``passthrough_cols``."""
    days = F.inline(F.arrays_zip(F.col("dates").alias("date"), *measure_arrays()))
    return valid_df.select(*passthrough_cols, days).select(
        *passthrough_cols, "date", *map(typed_measure, MEASURES)
    )


def _unless_unparsed(validation_result: Column) -> Column:
    failure_reason = F.when(~F.col("fetched"), "not_fetched").when(
        ~F.col("parsed"), "not_parsed"
    )
    return failure_reason.otherwise(validation_result)
