"""Members of the JSON text fields that listening events carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE_SCHEMA = "struct<name:string, full_name:string, country_code:string, place_type:string>"
POINT_SCHEMA = "struct<type:string, coordinates:array<double>>"
ENTITIES_SCHEMA = "struct<hashtags:array<struct<text:string>>>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_member(c: str | Column, schema: str) -> Column:
    """Parse a JSON object text into a struct of the wanted members; anything else is null.

    Strict JSON: single-quoted (Python-literal) text does not count as an object.
    """
    return F.from_json(_col(c), schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def place(c: str | Column) -> Column:
    """The place object's members (name, full_name, country_code, place_type)."""
    return json_member(c, PLACE_SCHEMA)


def point(c: str | Column) -> Column:
    """Struct of (lat, lon), in degrees, for a GeoJSON Point; null otherwise."""
    p = json_member(c, POINT_SCHEMA)
    coords = p["coordinates"]
    ok = (
        (p["type"] == F.lit("Point"))
        & (F.size(coords) == 2)
        & F.get(coords, 0).isNotNull()
        & F.get(coords, 1).isNotNull()
    )
    return F.when(ok, F.struct(F.get(coords, 1).alias("lat"), F.get(coords, 0).alias("lon")))


def point_cells(c: str | Column) -> Column:
    """Struct of (lat_cell, lon_cell), whole degrees, for a GeoJSON Point; null otherwise."""
    p = point(c)
    return F.when(
        p.isNotNull(),
        F.struct(
            F.floor(p["lat"]).cast("int").alias("lat_cell"),
            F.floor(p["lon"]).cast("int").alias("lon_cell"),
        ),
    )


def is_json_object(value: str | Column = "value") -> Column:
    """True when the text is one complete JSON object and nothing more (NaN number tokens allowed).

    The JSON parser ignores what follows the first value. So the text is read as
    the first of two array items, and the second, marked by the text's own hash,
    must come right after it.
    """
    text = _col(value).cast("string")
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]')),
                        "array<struct<_end:string>>", {"allowSingleQuotes": "false"})
    alone = (F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull() & (F.get(items, F.lit(1))["_end"] == mark)
    return F.coalesce(alone, F.lit(False))


# The pieces of a Python literal: a quoted text with its escapes, or what stands between two of them.
# Unrolled and possessive, so that a text thousands of characters long does not overflow the stack.
_LITERAL_PIECE = r"""(?s)('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++)"""
_PLAIN_PIECE = r"\A(?:None|True|False|[\s\d{}\[\](),:.+\-]|(?<=\d)[eE_])*+\z"


def _quoted_as_json(piece: Column) -> Column:
    """A quoted Python text as a JSON text. An escaped backslash waits as \\x01, which a literal never holds."""
    body = F.replace(F.substring(piece, F.lit(2), F.length(piece) - F.lit(2)), F.lit("\\\\"), F.lit("\x01"))
    for old, new in ((r"\\x([0-9a-fA-F]{2})", r"\\u00$1"), (r"\\U[0-9a-fA-F]{8}", r"\\ufffd"), (r"\\?(['\"])", "$1"), ('"', r'\\"')):
        body = F.regexp_replace(body, old, new)
    return F.concat(F.lit('"'), F.replace(body, F.lit("\x01"), F.lit("\\\\")), F.lit('"'))


def _plain_as_json(piece: Column) -> Column:
    for old, new in (("None", "null"), ("True", "true"), ("False", "false"), (r"\(", "["), (r"\)", "]"), (r",\s*([\]}])", "$1")):
        piece = F.regexp_replace(piece, old, new)
    return piece


def python_dict_as_json(c: str | Column) -> Column:
    """The JSON text of a Python-literal dictionary of texts, numbers, None, True, False, lists and tuples.

    Null for anything else, a text that ends early included. Runs in the JVM. An
    escape for a character beyond U+FFFF becomes U+FFFD.
    """
    text = _col(c)
    pieces = F.regexp_extract_all(text, F.lit(_LITERAL_PIECE), 1)
    quoted = lambda p: p.startswith("'") | p.startswith('"')
    whole = (F.array_join(pieces, "") == text) & F.forall(pieces, lambda p: quoted(p) | p.rlike(_PLAIN_PIECE))
    json = F.array_join(F.transform(pieces, lambda p: F.when(quoted(p), _quoted_as_json(p)).otherwise(_plain_as_json(p))), "")
    return F.get(F.filter(F.array(F.when(whole, json)), is_json_object), F.lit(0))


def hashtags(c: str | Column) -> Column:
    """Array of hashtag texts from a Python-literal entities dictionary; null if it does not read."""
    return F.transform(json_member(python_dict_as_json(c), ENTITIES_SCHEMA)["hashtags"], lambda h: h["text"])
