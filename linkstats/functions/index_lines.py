"""Parsing of raw capture index lines (one JSON object per line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode White_Space characters: U+0009 to U+000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_DECIMAL_INT = r"^-?[0-9]+\z"


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(WHITE_SPACE))


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _string_field(v: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    return F.when(
        _field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string")
    )


def _text_field(v: Column, name: str) -> Column:
    """The field's value as text, whatever its JSON type; NULL if absent."""
    return F.try_variant_get(v, f"$.{name}", "string")


def _integer_field(v: Column, name: str) -> Column:
    """The field as BIGINT when it is a JSON string or number holding a
    decimal integer that fits 64 bits, else NULL. A number written with a
    decimal point or an exponent is none, even if its value is whole."""
    text = F.try_variant_get(v, f"$.{name}", "string")
    written_whole = _field_type(v, name).isin("STRING", "BIGINT")
    return F.when(text.rlike(_DECIMAL_INT) & written_whole, text.try_cast("bigint"))


def with_parsed_line(df: DataFrame, line_col: str = "line", out: str = "_p") -> DataFrame:
    """Add ``out``, the struct of ``parsed_fields`` of each row's line.

    The JSON text is parsed once per row. The parsed value comes out of a
    one-row generator, so the optimizer cannot copy the parse into each
    field or into a filter pushed down past the fields, which would parse
    the same line once per use.
    """
    one = F.array(F.struct(F.try_parse_json(F.col(line_col)).alias("_v")))
    parsed = df.select("*", F.inline(one))
    return parsed.withColumn(out, parsed_fields(F.col("_v"))).drop("_v")


def parsed_fields(v: Column) -> Column:
    """Struct of the locator fields of one trimmed index line, given its
    parsed JSON value (NULL when the line is not JSON).

    Fields: url, filename, offset, length, range_start, range_end, ok,
    error, timestamp, status, mime, languages. ``ok`` holds when the line is
    a JSON object with a non-empty string filename, a decimal-integer offset
    >= 0 and a decimal-integer length >= 1. Fields that did not parse are
    NULL; ``error`` names the first problem and is NULL exactly when ok.
    """
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    obj = F.when(is_object, v)
    filename = _string_field(obj, "filename")
    offset = _integer_field(obj, "offset")
    length = _integer_field(obj, "length")
    good_file = F.coalesce(F.length(filename) > 0, F.lit(False))
    good_offset = F.coalesce(offset >= 0, F.lit(False))
    good_length = F.coalesce(length >= 1, F.lit(False))
    range_end = F.try_subtract(F.try_add(offset, length), F.lit(1))
    error = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~good_file, F.lit("bad_filename"))
        .when(~good_offset, F.lit("bad_offset"))
        .when(~good_length, F.lit("bad_length"))
        .when(range_end.isNull(), F.lit("range_overflow"))
    )
    ok = error.isNull()
    return F.struct(
        _string_field(obj, "url").alias("url"),
        F.when(good_file, filename).alias("filename"),
        F.when(good_offset, offset).alias("offset"),
        F.when(good_length, length).alias("length"),
        F.when(ok, offset).alias("range_start"),
        F.when(ok, range_end).alias("range_end"),
        ok.alias("ok"),
        error.alias("error"),
        _text_field(obj, "timestamp").alias("timestamp"),
        _text_field(obj, "status").alias("status"),
        _text_field(obj, "mime").alias("mime"),
        _text_field(obj, "languages").alias("languages"),
    )
