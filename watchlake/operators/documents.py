"""Strict JSON parsing against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.parsing import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def with_parsed_json(df: DataFrame, column: str, schema_ddl: str) -> DataFrame:
    """Parse ``column`` as a JSON object with the fields declared in ``schema_ddl``.

    Adds ``document`` and two non-null flags: ``well_formed`` if the text is exactly one JSON
    object, and ``fits_shape`` if its nested objects and arrays also match the schema. On a schema
    mismatch, only the mismatched values are null.
    """
    # Spark stops parsing after the first value and ignores trailing content. To detect it, wrap the
    # text between two sentinels. They contain the text's own hash, so the input cannot forge them.
    text_hash = F.xxhash64(column)
    sentinel = F.concat(F.lit('{"_seal":'), text_hash, F.lit("}"))
    envelope = F.concat(
        F.lit('{"content":['),
        sentinel,
        F.lit(","),
        column,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    content_type = f"array<struct<{schema_ddl}, _seal bigint>>"

    def is_valid_envelope(content: Column) -> Column:
        first, payload, last = (F.get(content, index) for index in range(3))
        sentinels_match = (first["_seal"] == text_hash) & (last["_seal"] == text_hash)
        return (
            (F.array_size(content) == 3) & sentinels_match & payload.isNotNull()
        ).eqNullSafe(True)

    strict_parse = F.from_json(
        envelope, f"content {content_type}, rejected string", _STRICT_JSON_OPTIONS
    )
    matches_schema = F.col("_parsed.rejected").isNull()
    lenient_parse = F.try_variant_get(
        F.try_parse_json(envelope), "$.content", content_type
    )
    content = F.when(matches_schema, F.col("_parsed.content")).otherwise(lenient_parse)
    well_formed = is_valid_envelope(F.col("_content"))
    return (
        df.withColumn("_parsed", evaluate_once(strict_parse))
        .withColumn("_content", evaluate_once(content))
        .withColumns(
            {"well_formed": well_formed, "fits_shape": well_formed & matches_schema}
        )
        .withColumn("document", F.get("_content", 1))
        .drop("_parsed", "_content")
    )
