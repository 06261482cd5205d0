"""Vector expressions: strict JSON parsing, validity tests, JSON export and cosine similarity.

Spark's ``from_json`` is lenient (it accepts trailing text and quoted ``"NaN"``), so a vector's text
is first checked against a strict JSON-array-of-numbers pattern and only then parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number as RFC 8259 writes it.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A number, or one of the non-finite literals the JSON reader also understands.
_JSON_NUMBER_OR_LITERAL = rf"(?:{_JSON_NUMBER}|NaN|-?Infinity)"
# A whole text that is one JSON array of numbers (white space allowed around the parts).
JSON_NUMBER_ARRAY = rf"^\s*\[\s*(?:{_JSON_NUMBER_OR_LITERAL}(?:\s*,\s*{_JSON_NUMBER_OR_LITERAL})*+)?\s*\]\s*$"

_POS_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_array_text(text) -> Column:
    """True when the text is a JSON array whose elements are all numbers (NaN/Infinity included)."""
    return F.coalesce(_col(text).rlike(JSON_NUMBER_ARRAY), F.lit(False))


def parse_number_array(text, element_type: str = "double") -> Column:
    """The text's numbers as an array, or null when the text is not a JSON array of numbers."""
    return F.when(is_number_array_text(text), F.from_json(_col(text), f"array<{element_type}>"))


def all_finite(arr) -> Column:
    return F.forall(_col(arr), lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(_POS_INF)))


def is_valid_vector(arr, dim: int) -> Column:
    """Non-null, exactly ``dim`` elements, all finite."""
    a = _col(arr)
    return F.coalesce(a.isNotNull() & (F.size(a) == dim) & all_finite(a), F.lit(False))


def vector_to_json(arr) -> Column:
    """A JSON list of the vector's numbers (widened to double so float values print exactly)."""
    return F.to_json(_col(arr).cast("array<double>"))


def dot(a, b) -> Column:
    """Dot product in double precision, summed in element order."""
    pairs = F.arrays_zip(_col(a).cast("array<double>").alias("x"), _col(b).cast("array<double>").alias("y"))
    return F.aggregate(pairs, F.lit(0.0).cast("double"), lambda acc, p: acc + p["x"] * p["y"])


def squared_norm(a) -> Column:
    return F.aggregate(_col(a).cast("array<double>"), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def cosine(a, b, digits: int | None = 6) -> Column:
    """Cosine similarity ``a.b / (|a| |b|)`` in double, 0 when either norm is 0, rounded half away
    from zero to ``digits`` places (``None`` keeps it unrounded)."""
    na, nb = squared_norm(a), squared_norm(b)
    raw = F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (F.sqrt(na) * F.sqrt(nb)))
    return F.round(raw, digits) if digits is not None else raw
