"""Parse records from the JSON responses of the poverty index API.

A body has the form `{"data": [record, ...]}`. It is parsed once into a variant and then cast to an explicit schema
field by field, so a type mismatch in one field never drops its record or any other.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numbers import to_number

# Metrics are read as strings, since they arrive as both numbers and strings. Fields whose JSON type
# matters remain variants.
RECORD_SCHEMA = """struct<
    location_code: variant, mpi: string, headcount_ratio: string, intensity_of_deprivation: string,
    reference_period_start: variant, admin_level: variant, admin1_code: string>"""
# Schema for inspecting records whose field names are not known in advance.
ANY_RECORD_SCHEMA = "map<string, variant>"

OUTCOMES = ["no_answer", "rate_limited", "http_error", "bad_json", "empty", "ok"]

# Spark stops parsing after the first JSON value. To detect trailing text, require a sentinel directly after
# the body. It is random so that it cannot collide with the body's content.
_END_MARK = f"end_{uuid.uuid4().hex}"
# Strict JSON, without the default parser's limits on string length, number length and nesting depth.
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
_OVERLONG_KEY_PATTERN = r'(?<=")[^"\\]{50000,}+(?="\s*:)'
# Matches a numeric literal in a field that is stored as a string.
_NUMERIC_TEXT_FIELD_PATTERN = r'("(?:location_code|reference_period_start)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def parse_responses(
    responses: DataFrame, record_schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Replace `body` with `document`, which is null unless the status is 200 and the body is a single JSON object.

    `document.data` is null if there is no such array, and its non-object elements become null.
    A valid body is never treated as malformed: if it exceeds Spark's limits (e.g. 128 MiB), the job fails.
    """
    body = F.col("body")
    if record_schema == RECORD_SCHEMA:
        # Quote the numbers to preserve their digits; once parsed, 2015.10 is indistinguishable from 2015.1.
        body = F.regexp_replace(body, _NUMERIC_TEXT_FIELD_PATTERN, '$1"$2"')
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',{{"{_END_MARK}":true}}]'))
    parsed_df = responses.withColumn(
        "body", F.when(F.col("status_code") == 200, _try_parse_json(wrapped_body))
    )
    has_sentinel = F.try_variant_get("body", f"$[1].{_END_MARK}", "boolean")
    document = F.try_variant_get(
        "body", "$[0]", f"struct<data: array<{record_schema}>>"
    )
    return parsed_df.withColumn("document", F.when(has_sentinel, document)).drop("body")


def _try_parse_json(json_text: Column) -> Column:
    """Parse JSON into a variant, or null if invalid. Only text rejected by the default parser is parsed again."""
    sanitized = F.regexp_replace(json_text, _OVERLONG_KEY_PATTERN, "")
    wrapped = F.concat(F.lit('{"all":'), json_text, F.lit("}"))
    sentinel_parse = F.from_json(
        sanitized, f"array<struct<{_END_MARK}: boolean>>", _JSON_PARSER_OPTIONS
    )
    full_parse = F.from_json(
        wrapped, "struct<all: variant>", _JSON_PARSER_OPTIONS | {"mode": "FAILFAST"}
    )
    return F.coalesce(
        F.try_parse_json(json_text),
        F.when(F.get(sentinel_parse, 1)[_END_MARK], full_parse["all"]),
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add the record count (`records`) and `outcome` to each parsed response."""
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status == 429, "rate_limited")
        .when(status != 200, "http_error")
        .when(F.col("document").isNull(), "bad_json")
        .when(F.col("records") == 0, "empty")
        .otherwise("ok")
    )
    record_count = F.coalesce(F.array_size(F.array_compact("document.data")), F.lit(0))
    return parsed_df.withColumn("records", record_count).withColumn("outcome", outcome)


def is_retryable_failure(outcome: Column) -> Column:
    """Return whether the request should be retried. An empty result is not a failure."""
    return ~outcome.isin("ok", "empty")


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode the data array into one row per `record`, with a 1-based `record_index`."""
    # With a non-outer posexplode, Spark would parse each body again to filter out empty arrays early.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("document.data").alias("record_index", "record")
    )
    records = exploded_df.filter(F.col("record").isNotNull()).drop("document")
    return records.withColumn("record_index", F.col("record_index") + 1)


def flatten_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, with its response's columns and its fields mapped to warehouse column names."""
    return (
        explode_records(parsed_df)
        .withColumns(extract_record_fields(F.col("record")))
        .drop("record")
    )


def extract_record_fields(record: Column) -> dict[str, Column]:
    """Map warehouse column names to the fields of a parsed record. Missing or invalid fields are null."""
    level = record["admin_level"]
    return {
        "country_code": _as_text(record["location_code"]),
        "mpi_score": to_number(record["mpi"]),
        "poverty_headcount_pct": to_number(record["headcount_ratio"]),
        "deprivation_intensity": to_number(record["intensity_of_deprivation"]),
        "report_year": _as_text(record["reference_period_start"]),
        "admin_level": F.when(json_type(level) == "number", level.try_cast("double")),
        "district_code": record["admin1_code"],
    }


def read_records(responses: DataFrame) -> DataFrame:
    """Return the records of all responses, skipping failed or malformed responses."""
    return flatten_records(parse_responses(responses))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    type_names = "map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')"
    return F.when(
        value.isNotNull(),
        F.coalesce(F.try_element_at(F.expr(type_names), type_prefix), F.lit("number")),
    )


def _as_text(value: Column) -> Column:
    return F.when(json_type(value).isin("string", "number"), value.try_cast("string"))
