"""Canonical JSON text for staged documents, as a JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended-JSON wrappers of the document store: {"$oid": "<hex>"} and {"$date": "<ISO time>"}.
_OID = r'\{\s*"\$oid"\s*:\s*"([^"\\]*)"\s*\}'
_DATE = r'\{\s*"\$date"\s*:\s*"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})[^"\\]*"\s*\}'


def unwrap_extended_json(text: Column) -> Column:
    """Replace ObjectId wrappers by their hex text and date wrappers by `yyyy-MM-dd HH:mm:ss`.

    Dates are cut to whole seconds. Quotes inside JSON strings are escaped, so a
    wrapper-like pattern inside a string value never matches.
    """
    return F.regexp_replace(F.regexp_replace(text, _OID, '"$1"'), _DATE, '"$1 $2"')


def whole_json(text: Column) -> Column:
    """The text as a variant if all of it is one JSON value, else NULL.

    The parser stops after the first value and ignores what follows. So the text is
    read as the first of two elements, of which the second is its own hash: whatever
    the text holds, it cannot close the list and supply that number itself. The value
    is picked by its place, NULL for none: behind a condition, the text would be parsed again.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(pair, "$[1]", "bigint") == mark
    return F.get(F.array(F.try_variant_get(pair, "$[0]", "variant")), F.when(alone, F.lit(0)))


def canonical_json(text: Column | str) -> Column:
    """Document text with keys sorted at every depth and non-ASCII kept.

    Parsing into a variant stores object keys sorted, and `to_json` writes them
    back compactly, so equal documents give equal text whatever their key order.
    Text that is not JSON is kept unchanged rather than lost: staging does not
    validate payloads.
    """
    col = F.col(text) if isinstance(text, str) else text
    unwrapped = unwrap_extended_json(col)
    return F.coalesce(F.to_json(whole_json(unwrapped)), unwrapped)


def json_object(*cols: str) -> Column:
    """Canonical JSON object of the named columns, nulls kept as JSON null."""
    return F.to_json(F.struct(*sorted(cols)), {"ignoreNullFields": "false"})
