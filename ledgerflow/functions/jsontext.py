"""JSON text and content hashes that agree byte for byte with Python's ``json``.

Record hashes are the SHA-256 hex of a record serialized with sorted keys,
``", "`` and ``": "`` separators and non-ASCII characters kept as they are.
Spark's JSON writer escapes the same characters as Python but writes the hex
digits of ``\\u00XX`` escapes in upper case, so those are lowered here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What JSON text escapes.
_SPECIAL = r'["\\\x00-\x1f]'
# Control characters whose \u00XX escape contains a hex letter; Python writes
# them in lower case (\u000b), the JVM writer in upper case (\u000B).
_UPPER_HEX_ESCAPES = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def _quoted(col: Column) -> Column:
    return F.concat(F.lit('"'), col, F.lit('"'))


def json_string(col: Column) -> Column:
    """The JSON string literal for a text column (``"null"`` for NULL).

    Text without quotes, backslashes or control characters is only wrapped in
    quotes; other text goes through the JVM JSON writer. Pass the finished
    document through :func:`python_escapes` to match Python's spelling of
    control-character escapes.
    """
    # In the open, the writer makes every row slow, also those without such characters; within a transform only those that need it.
    escaped = F.transform(F.array(col), lambda text: F.regexp_replace(F.to_json(F.array(text)), r'^\[|\]$', ''))[0]
    plain = _quoted(col)
    return F.when(col.isNull(), F.lit("null")).when(col.rlike(_SPECIAL), escaped).otherwise(plain)


def python_escapes(document: Column) -> Column:
    """Lower-case the hex digits of ``\\u00XX`` escapes, as Python writes them."""
    fixed = document
    for code in _UPPER_HEX_ESCAPES:
        fixed = F.regexp_replace(fixed, r'(?<!\\)((?:\\\\)*+)\\u' + code, r'$1\\u' + code.lower())
    return F.when(document.contains("\\u00"), fixed).otherwise(document)


def without_leading_zeros(col: Column) -> Column:
    """Text that is all digits without its leading zeros; other text as it is."""
    return F.when(col.rlike(r'^[0-9]+$'), F.regexp_replace(col, r'^0++(?=[0-9])', '')).otherwise(col)


def json_integer_or_string(col: Column, string=json_string) -> Column:
    """A number when the text is all digits (leading zeros dropped), else a string."""
    return F.when(col.rlike(r'^[0-9]+$'), without_leading_zeros(col)).otherwise(string(col))


def sorted_object(fields: dict[str, Column], skip_nulls: bool = True) -> Column:
    """A JSON object of already-serialized values, keys sorted.

    With ``skip_nulls`` a NULL value omits its key; otherwise NULL is written
    as ``null``.
    """
    return python_escapes(_object_text(fields if skip_nulls else {k: F.coalesce(v, F.lit("null")) for k, v in fields.items()}))


def _object_text(fields: dict[str, Column]) -> Column:
    parts = [F.concat(F.lit('"' + key + '": '), fields[key]) for key in sorted(fields)]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def sorted_text_object(names: list[str] | tuple[str, ...], integers: tuple[str, ...] = ()) -> Column:
    """A JSON object of the non-NULL text columns ``names``, keys sorted; those in ``integers`` are numbers when all digits.

    Special characters are looked for once in all columns together, and only rows that have some are escaped.
    """
    def values(string) -> dict[str, Column]:
        return {n: F.when(F.col(n).isNotNull(), json_integer_or_string(F.col(n), string) if n in integers else string(F.col(n))) for n in names}

    return F.when(F.concat_ws("", *names).rlike(_SPECIAL), sorted_object(values(json_string))).otherwise(_object_text(values(_quoted)))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def merged_object(pairs: Column, extra: dict[str, Column]) -> Column:
    """The JSON object of ``pairs`` (``array<struct<k, v>>`` of JSON texts) and extra serialized fields, keys sorted.

    Extra fields replace same-named fields of the object; a NULL extra value
    is written as ``null``.
    """
    extra_keys = ['"' + k + '"' for k in extra]
    kept = F.filter(pairs, lambda p: ~p["k"].isin(extra_keys))
    added = F.array(*[F.struct(F.lit('"' + k + '"').alias("k"), F.coalesce(v, F.lit("null")).alias("v"))
                      for k, v in extra.items()])
    rendered = F.transform(F.array_sort(F.concat(kept, added)), lambda p: F.concat(p["k"], F.lit(": "), p["v"]))
    return python_escapes(F.concat(F.lit("{"), F.array_join(rendered, ", "), F.lit("}")))


def python_datetime_text(col: Column) -> Column:
    """Python's ``str()`` of a date-time: ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when nonzero."""
    micros = F.unix_micros(col.cast("timestamp")) % F.lit(1_000_000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), fraction)


def python_value_json(col: Column, dtype) -> Column:
    """A column value as Python's ``json.dumps(..., default=str)`` writes it.

    Strings are JSON strings; decimals, dates and date-times are their ``str``
    text as a JSON string; integers and booleans are bare; NULL is ``null``.
    """
    from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegralType, StringType,
                                   TimestampNTZType, TimestampType)
    if isinstance(dtype, StringType):
        return json_string(col)
    if isinstance(dtype, (IntegralType, BooleanType)):
        return F.coalesce(col.cast("string"), F.lit("null"))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        text = python_datetime_text(col)
    elif isinstance(dtype, (DecimalType, DateType)):
        text = col.cast("string")
    else:
        raise TypeError(f"no JSON text rule for {dtype}")
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit("null"))
