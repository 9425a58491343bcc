"""JSON encoding, validating decode and path flattening, all evaluated on
the JVM (``to_json`` and the VARIANT type) so they stay inside whole-stage
code generation and never start a Python worker."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Appended as a last array element when checking that a text holds exactly
# one JSON value (see ``parse_single_json``).
_END_MARK = "\\u0000quayside-end"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_STRING_TYPES = r"^STRING$"


def _json_value_text(col: Column, dtype: T.DataType) -> Column:
    """JSON text of one value: plain decimal notation for exact numbers,
    ``null`` for NULL, otherwise Spark's own JSON writer."""
    if isinstance(dtype, (T.DecimalType, T.ByteType, T.ShortType, T.IntegerType,
                          T.LongType)):
        text = col.cast("string")
        if isinstance(dtype, T.DecimalType) and dtype.scale > 6:
            # Without ANSI casts, values this small would get an exponent.
            digits = F.to_char(F.abs(col), F.lit("0." + "0" * dtype.scale))
            tiny = F.concat(F.when(col < 0, "-").otherwise(""), F.trim(digits))
            text = F.when(F.abs(col) < F.lit(0.000001), tiny).otherwise(text)
        return F.coalesce(text, F.lit("null"))
    wrapped = F.to_json(F.struct(col.alias("v")), {"ignoreNullFields": "false"})
    # Strip the '{"v":' prefix and the closing brace.
    return F.substring(wrapped, F.lit(6), F.length(wrapped) - 6)


def encode_json(df: DataFrame, columns: Sequence[str] | None = None,
                lower_keys: bool = True) -> Column:
    """One JSON object text per row, keyed by column name.

    Exact numbers (decimals and integers) are written in plain decimal
    notation so that text-based readers and the capture rule read them back;
    NULLs are written as explicit ``null``; each key's closing quote is
    directly followed by its colon.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(fields)
    parts: list[Column] = []
    for i, name in enumerate(names):
        key = name.lower() if lower_keys else name
        prefix = ("{" if i == 0 else ",") + json.dumps(key) + ":"
        parts += [F.lit(prefix), _json_value_text(F.col(name), fields[name])]
    parts.append(F.lit("}" if names else "{}"))
    return F.concat(*parts)


# Strict JSON, with strings of any length.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}


def _wrapped(text: Column) -> Column:
    """VARIANT of ``[text, marker]``: the text as the first element of an
    array closed by a marker element.  Of a repeated key, the last value
    counts; that needs ``spark.sql.variant.allowDuplicateKeys`` (one of the
    session's recommended settings), else such a text is invalid."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END_MARK}"]')), "variant", _JSON_OPTIONS)


def _single(wrapped: Column) -> Column:
    """Whether the wrapped text was exactly one JSON value: trailing content
    (which a plain parse would ignore) makes the array invalid or moves the
    marker."""
    marker = F.try_variant_get(wrapped, "$[1]", "string")
    return F.coalesce(marker.eqNullSafe(F.lit("\u0000quayside-end"))
                      & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), F.lit(False))


def _in_first(path: str) -> str:
    """A JSON path of the text rewritten to address it inside the wrapper."""
    return "$[0]" + path[1:]


def _key_path(key: str) -> str:
    """Path of an object key of the wrapped text's value."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key):
        return f"$[0].{key}"
    if "'" in key:
        raise ValueError(f"key {key!r} cannot be addressed in a JSON path")
    return f"$[0]['{key}']"


def parse_single_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, surrounding
    white space allowed; NULL for invalid, cut-off or trailing text."""
    wrapped = _wrapped(text)
    return F.when(_single(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def _starts_object(text: Column) -> Column:
    """For a text known to hold exactly one JSON value: whether that value
    is an object, read from its first character after JSON white space."""
    return text.rlike(r"^[ \t\r\n]*\{")


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    The value is produced by a one-row generator.  The optimizer neither
    pushes later filters below a generator nor merges projections across
    it, so filters on anything derived from ``name`` reuse the computed
    column instead of repeating an expensive expression such as a JSON
    parse."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _kind(variant: Column) -> Column:
    return F.schema_of_variant(variant)


_SPARK_TYPES = {"string": "string", "number": "double"}


def decode_json(df: DataFrame, text_col: str, fields: Mapping[str, str],
                keep: Sequence[str] = ()) -> DataFrame:
    """Validate and decode one JSON object per row.

    ``fields`` maps each required key (case-sensitive) to 'string' or
    'number'; a JSON null is accepted for either and extra keys are ignored.
    Returns ``keep`` columns, the text, one typed column per field and
    ``reason``: NULL for a valid row, else the first of 'null_value',
    'empty', 'not_json', 'not_object', 'missing_key', 'wrong_type'.
    Split on ``reason`` to get the valid rows and the quarantine.

    The text is parsed once, in its own projection, and every check reads
    the parsed value; the fields are read in place, without copying the
    object out of the parse.  The checks too run once a row, also when the
    result is filtered on ``reason``.
    """
    keys = list(fields)
    text = F.col(text_col)
    parsed = evaluate_once(df.select(*keep, text_col), "__w", _wrapped(text))
    probed = parsed.select(
        *keep, text_col, _single(F.col("__w")).alias("__one"),
        *[F.variant_get("__w", _key_path(k), "variant").alias(f"__f{i}") for i, k in enumerate(keys)])
    kinds = probed.select(
        *keep, text_col, "__one", *[f"__f{i}" for i in range(len(keys))],
        *[_kind(F.col(f"__f{i}")).alias(f"__k{i}") for i in range(len(keys))])
    present = [F.col(f"__f{i}").isNotNull() for i in range(len(keys))]
    typed_ok = [_kind_ok(F.col(f"__k{i}"), fields[k]) for i, k in enumerate(keys)]
    reason = (F.when(text.isNull(), "null_value")
              .when(text.rlike(r"(?U)^\s*$"), "empty")
              .when(~F.col("__one"), "not_json")
              .when(~_starts_object(text), "not_object")
              .when(~_all(present), "missing_key")
              .when(~_all(typed_ok), "wrong_type"))
    checked = evaluate_once(kinds, "reason", reason)
    decoded = [F.when(F.col("reason").isNull(),
                      F.try_variant_get(F.col(f"__f{i}"), "$", _SPARK_TYPES[k_kind])).alias(k)
               for i, (k, k_kind) in enumerate(fields.items())]
    return checked.select(*keep, text_col, *decoded, "reason")


def _kind_ok(kind: Column, expected: str) -> Column:
    pattern = _NUMBER_TYPES if expected == "number" else _STRING_TYPES
    return (kind == "VOID") | kind.rlike(pattern)


def _all(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def flatten_json(df: DataFrame, text_col: str,
                 paths: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add typed values read at JSON paths of an object text.

    ``paths`` maps an output name to (path, kind), for example
    ``{"temperature": ("$.main.temp", "number")}``.  A value is NULL when
    the text is not one complete JSON object, the path is absent, or the
    value there is not of ``kind``; array items past the one named are
    ignored, and an empty array gives NULL.
    """
    cols = df.columns
    text = F.col(text_col)
    parsed = evaluate_once(df, "__w", _wrapped(text))
    usable = _single(F.col("__w")) & _starts_object(text)
    at = parsed.select(*cols, *[F.when(usable, F.variant_get("__w", _in_first(path), "variant"))
                                .alias(f"__p{i}") for i, (path, _) in enumerate(paths.values())])
    out = []
    for i, (name, (_, kind)) in enumerate(paths.items()):
        v = F.col(f"__p{i}")
        kind_ok = _kind(v).rlike(_NUMBER_TYPES if kind == "number" else _STRING_TYPES)
        out.append(F.when(kind_ok, F.try_variant_get(v, "$", _SPARK_TYPES[kind])).alias(name))
    return at.select(*cols, *out)
