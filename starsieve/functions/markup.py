"""Plain text extraction from HTML fragments in archive exports."""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
TAG_PATTERN = r"<[^>]++>"

# A measurement is three spans on one line: the value, its upper error and its lower error.
MEASUREMENT_CLASSES = ("supersubNumber", "superscript", "subscript")
# The class may be single-quoted, double-quoted or unquoted, and appear alongside other classes and attributes.
SPAN_TEMPLATE = r"""<(?i:span\s(?:[^>]*\s)?class)\s*=\s*(?:["'](?:[^"'>]*\s)?)?{}(?=["'\s>])[^>]*+>([^<]++)</(?i:span)\s*>"""
MEASUREMENT_PATTERN = r"[^\n]*?".join(map(SPAN_TEMPLATE.format, MEASUREMENT_CLASSES))

# Entities that archives double-escape, in the order the second pass decodes them.
DOUBLE_ESCAPED_ENTITIES = "&plusmn; &aacute; &eacute; &iacute; &oacute; &uacute; &nbsp; &amp; &lt; &gt;".split()


def _decode(text: str) -> str:
    text = html.unescape(text)
    for entity in DOUBLE_ESCAPED_ENTITIES if "&" in text else ():
        text = text.replace(entity, html.unescape(entity))
    return text


@F.arrow_udf(StringType())
def _decode_entities(texts: pa.Array) -> pa.Array:
    """Decode HTML entities. Uses a UDF because Spark has no built-in for HTML5's roughly 2,000 named entities."""
    encoded = texts.dictionary_encode()
    return pa.array(map(_decode, encoded.dictionary.to_pylist()), texts.type).take(
        encoded.indices
    )


def may_contain_markup(text: Column) -> Column:
    return text.contains("&") | (text.contains("<") & text.contains(">"))


def to_plain_text(cell: Column) -> Column:
    """Extract the measurement value if present; otherwise strip tags, decode entities and collapse whitespace."""
    stripped = F.regexp_replace(cell, TAG_PATTERN, "")
    text = F.coalesce(_decode_entities(F.when(cell.contains("&"), stripped)), stripped)
    value = F.get(F.regexp_extract_all(cell, F.lit(MEASUREMENT_PATTERN), 1), 0)
    cleaned = F.coalesce(
        F.regexp_replace(
            value, rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", ""
        ),
        F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")),
    )
    # Convert empty strings to null. Unlike `nullif`, this evaluates its argument only once.
    return F.get(F.array_remove(F.array(cleaned), ""), 0)
