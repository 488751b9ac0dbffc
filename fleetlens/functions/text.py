"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _parsed(document: Column | str) -> Column:
    c = F.col(document) if isinstance(document, str) else document
    return F.try_parse_json(F.when(F.rtrim(c).endswith("}"), c))


def is_json_object(document: Column | str) -> Column:
    """Whether a text is a JSON object; false for NULL."""
    return F.coalesce(F.schema_of_variant(_parsed(document)).startswith("OBJECT"), F.lit(False))


def json_text(document: Column | str, key: str) -> Column:
    """The text under a key of a JSON object; NULL if the document is no object, or has no text there."""
    parsed = _parsed(document)
    path = f"$['{key}']"
    is_text = F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == "STRING"
    return F.when(is_text, F.try_variant_get(parsed, path, "string"))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters, non-ASCII letters included, stay as they are."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, UPPER_ASCII, LOWER_ASCII)
