"""Typed, validated values taken from JSON text.

A record is parsed once into a ``VARIANT`` with ``try_parse_json``; each column
is then extracted by JSON path as text and converted with the load rules:

* string columns keep the text and must fit their width in UTF-8 bytes;
* int and long columns accept a JSON number or a quoted number that is whole
  and in range (``15`` and ``15.0`` pass; ``1.5``, ``"n/a"`` and out-of-range
  values are errors);
* float columns accept a number or a quoted number;
* an empty string is NULL in any numeric column; an absent key or JSON null is
  NULL everywhere.

Each conversion yields the value and a reason string that is NULL when the value
is acceptable, so one expression serves both the failing and the quarantining
loads.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from playstar.functions.conform import too_wide
from playstar.schemas import max_bytes

_RANGES = {
    IntegerType: (-(2**31), 2**31 - 1),
    LongType: (-(2**63), 2**63 - 1),
}

# Wide enough for every long, with room for a fraction to be detected.
_WHOLE_NUMBER_TYPE = "decimal(38,18)"


@dataclass(frozen=True)
class Converted:
    value: Column
    reason: Column


def parse_record(text: Column) -> Column:
    """The text as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_single_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and nothing else.

    ``try_parse_json`` ignores anything after the first value, so the text is
    also wrapped in brackets and must form a one-element JSON array. With another
    element behind it there must be two: text that closes the bracket itself, such
    as ``{}],[{}``, ends the array early and has one element both times.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_value = alone & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    starts_object = text.rlike(r"^\s*\{")
    return F.coalesce(parsed.isNotNull() & one_value & starts_object, F.lit(False))


def is_blank(text: Column) -> Column:
    """True when ``text`` is empty or white space only."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(True))


def extract_text(parsed: Column, path: str) -> Column:
    """The value at a JSON path as text; NULL when absent or JSON null."""
    return F.try_variant_get(parsed, path, "string")


_BRACKET_KEY = re.compile(r"^\$\['((?:[^'\\]|\\.)*)'\]$")
_DOT_KEY = re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$")


def top_level_key(path: str) -> str | None:
    """The key a path like ``$['key']`` or ``$.key`` names, or None for any other path."""
    m = _BRACKET_KEY.match(path)
    if m:
        return re.sub(r"\\(.)", r"\1", m.group(1))
    m = _DOT_KEY.match(path)
    return m.group(1) if m else None


def extract_texts(parsed: Column, paths: list[str]) -> list[Column]:
    """The values at several JSON paths as text, in path order.

    When every path names a distinct top-level key, the object is cast once to
    a struct of string fields, which looks each key up in a single pass;
    otherwise each path is extracted on its own. Both keep numbers exactly as
    parsed and match keys case-sensitively.
    """
    keys = [top_level_key(p) for p in paths]
    if all(k is not None for k in keys) and len(set(keys)) == len(keys):
        fields = ",".join("`" + k.replace("`", "``") + "`:string" for k in keys)
        record = F.try_variant_get(parsed, "$", f"struct<{fields}>")
        return [record.getField(k) for k in keys]
    return [extract_text(parsed, p) for p in paths]


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def numeric_text(text: Column) -> Column:
    """Trimmed text of a numeric value; NULL when absent, JSON null or empty."""
    return F.nullif(F.trim(text), F.lit(""))


def numeric_value(text: Column, field: StructField) -> Column:
    """The number a numeric column's text holds, before range and fraction checks."""
    if isinstance(field.dataType, (IntegerType, LongType)):
        return numeric_text(text).try_cast(_WHOLE_NUMBER_TYPE)
    if isinstance(field.dataType, FloatType):
        return numeric_text(text).try_cast("float")
    raise TypeError(f"no JSON conversion for {field.dataType}")


def convert(text: Column, number: Column | None, field: StructField) -> Converted:
    """Convert a value into ``field``'s type under the load rules.

    ``text`` is the extracted text; ``number`` is ``numeric_value`` of it for
    numeric columns (computed once, in an earlier projection) and None for strings.
    """
    name = field.name
    dt = field.dataType
    if isinstance(dt, StringType):
        limit = max_bytes(field)
        if limit is None:
            return Converted(text, F.lit(None).cast("string"))
        return Converted(text, F.when(too_wide(text, limit), F.lit(f"{name} exceeds {limit} bytes")))
    present = F.trim(text) != F.lit("")
    if isinstance(dt, (IntegerType, LongType)):
        low, high = _RANGES[type(dt)]
        # A nonzero digit after the point is a fraction even where the decimal
        # conversion rounds it away (more than 18 fractional digits).
        fraction = F.coalesce(F.trim(text).rlike(r"^[+-]?\d*\.\d*[1-9]\d*$"), F.lit(False))
        ok = (number == F.floor(number)) & (number >= F.lit(low)) & (number <= F.lit(high)) & ~fraction
        ok = F.coalesce(ok, F.lit(False))
        reason = F.when(present & ~ok, F.lit(f"{name} is not a whole {dt.simpleString()} in range"))
        return Converted(F.when(ok, number).cast(dt), reason)
    if isinstance(dt, FloatType):
        # A cast alone also takes "12f" and "NaN", and makes infinity of what is too large.
        finite = F.trim(text).rlike(_NUMBER) & (F.abs(number) < F.lit(float("inf")))
        ok = F.coalesce(finite, F.lit(False))
        return Converted(F.when(ok, number), F.when(present & ~ok, F.lit(f"{name} is not a number")))
    raise TypeError(f"no JSON conversion for {dt}")


def judge_records(records: DataFrame, text: str, keep: list[str], paths: list[str], schema: StructType) -> DataFrame:
    """Parse and convert every non-blank record of column ``text``.

    Returns ``keep`` columns, the text, one typed column per ``schema`` field
    (filled from the JSON path at the same position) and ``reason``, NULL for a
    good record. The work is staged in separate projections (parse, extract,
    number, convert, judge) so each expression is computed once per record and the
    generated code stays small.
    """
    fields = schema.fields
    if len(paths) != len(fields):
        raise ValueError(f"expected {len(fields)} JSON paths, got {len(paths)}")
    raw = [f"_raw{i}" for i in range(len(fields))]
    num = [f"_num{i}" for i in range(len(fields))]
    val = [f"_val{i}" for i in range(len(fields))]
    why = [f"_why{i}" for i in range(len(fields))]
    parsed = records.where(~is_blank(F.col(text))).select(*keep, text, parse_record(F.col(text)).alias("_v"))
    extracted = parsed.select(
        *keep,
        text,
        is_single_object(F.col(text), F.col("_v")).alias("_one_object"),
        *[value.alias(r) for value, r in zip(extract_texts(F.col("_v"), paths), raw)],
    )
    numeric = [not isinstance(f.dataType, StringType) for f in fields]
    numbered = extracted.select(
        *keep,
        text,
        "_one_object",
        *raw,
        *[numeric_value(F.col(r), f).alias(n) for r, n, f, is_num in zip(raw, num, fields, numeric) if is_num],
    )
    conv = [
        convert(F.col(r), F.col(n) if is_num else None, f) for r, n, f, is_num in zip(raw, num, fields, numeric)
    ]
    converted = numbered.select(
        *keep,
        text,
        "_one_object",
        *[c.value.alias(v) for c, v in zip(conv, val)],
        *[c.reason.alias(w) for c, w in zip(conv, why)],
    )
    judged = converted.select(
        *keep,
        text,
        *val,
        F.when(~F.col("_one_object"), F.lit("not exactly one JSON object"))
        .otherwise(F.coalesce(*[F.col(w) for w in why]))
        .alias("reason"),
    )
    good = F.col("reason").isNull()
    out = [
        *[F.col(c) for c in keep],
        F.col(text),
        *[F.when(good, F.col(v)).cast(f.dataType).alias(f.name) for v, f in zip(val, fields)],
        F.col("reason"),
    ]
    # The judged row leaves through a one-row generator. Catalyst does not push
    # filters on generated columns below a generator, so a later filter on
    # ``reason`` or a typed column is evaluated on the finished row instead of
    # being inlined into the parse, which would repeat the parse and the
    # conversions inside one oversized predicate.
    return judged.select(F.inline(F.array(F.struct(*out))))
