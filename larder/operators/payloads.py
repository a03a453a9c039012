"""Payload parsing with required fields, and explosion of nested arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_text import whole_json


def read_as(value: Column, kind: T.DataType) -> Column:
    """A variant as a column of the wanted type; a scalar of another JSON type becomes NULL.

    Text is never taken for a number nor a number for text, and a whole-number
    field takes no fraction. An element of an array that is no object has NULL fields.
    """
    if isinstance(kind, T.StructType):
        return F.struct(*(read_as(member(value, f.name), f.dataType).alias(f.name) for f in kind))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        # All members of an element are taken out in one go: Spark would look up each of them anew for every use.
        fields = kind.elementType.fields
        members = ",".join(f"`{f.name}`:variant" for f in fields)
        objects = F.try_variant_get(value, "$", f"array<struct<{members}>>")
        return F.transform(objects, lambda x: F.struct(*(read_as(x[f.name], f.dataType).alias(f.name) for f in fields)))
    if isinstance(kind, T.ArrayType):
        return F.transform(elements(value), lambda x: read_as(x, kind.elementType))
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        fits = found == "STRING"
    elif isinstance(kind, T.LongType):
        fits = found == "BIGINT"
    else:
        fits = found.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def member(value: Column, name: str) -> Column:
    """A member of a JSON object, as a variant; NULL if there is none."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def elements(value: Column) -> Column:
    """The elements of a JSON array, as variants; NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_present(value: Column) -> Column:
    """Whether a member is there and not JSON null, whatever its type."""
    return F.coalesce(F.schema_of_variant(value) != "VOID", F.lit(False))


def parse_payload(df: DataFrame, text_col: str, schema: T.StructType, alias: str = "p") -> DataFrame:
    """Add struct column `alias` parsed from JSON text, plus `<alias>_malformed`.

    Only the schema's fields are materialised. Malformed means that the text as a
    whole is not one JSON value. A field of the wrong type is NULL and leaves the
    other fields, and the other elements of its array, as they are.
    """
    out = df.withColumn("_json", whole_json(F.col(text_col)))
    return out.withColumn(alias, read_as(F.col("_json"), schema)).withColumn(
        f"{alias}_malformed", F.col("_json").isNull()).drop("_json")


def first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    """Text of the first failed check, NULL when all pass. A check is (ok, reason)."""
    expr = None
    for ok, reason in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def required(alias: str, paths: Sequence[str]) -> list[tuple[Column, str]]:
    """Checks that each field path is present and not NULL."""
    return [(F.col(f"{alias}.{p}").isNotNull(), f"missing, null or of the wrong type: {p}") for p in paths]


def payload_checks(alias: str, paths: Sequence[str]) -> list[tuple[Column, str]]:
    """Not-JSON first, then required fields."""
    return [(~F.col(f"{alias}_malformed"), "not valid JSON"), *required(alias, paths)]


def explode_lines(df: DataFrame, array_col: str, pos: str = "position", item: str = "item") -> DataFrame:
    """One row per array element with its 0-based position; an empty array gives none."""
    return df.select("*", F.posexplode(F.col(array_col)).alias(pos, item))
