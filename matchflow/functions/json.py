"""JSON columns: decoding documents, telling usable bodies apart, encoding rows.

All of it stays in Spark's JVM-side JSON reader (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.functions.schemas import resolvable

CORRUPT = "_corrupt_record"

_SYNTAX_ONLY = T.StructType([T.StructField(CORRUPT, T.StringType())])
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """The schema plus a text field that receives input which does not decode."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def decode(body: Column | str, schema: T.StructType) -> Column:
    """Decode JSON text into a struct of ``schema`` plus ``_corrupt_record``.

    The result is NULL for NULL or blank text, and has ``_corrupt_record`` set when
    the text is not one JSON object of compatible types.
    """
    parsed = F.from_json(body, with_corrupt_field(schema), _PERMISSIVE)
    renamed = resolvable(schema)
    if renamed == schema:
        return parsed
    # JSON keys match with exact case, but column references do not: rename the
    # alternate spellings by a positional cast so both stay addressable.
    return parsed.cast(with_corrupt_field(renamed))


def _one_value(body: Column) -> Column:
    """True when nothing follows the first JSON value of the text, which a parse of the text
    alone does not notice: as an array's content it must make one element."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def is_json_object(body: Column | str) -> Column:
    """True when the text is one syntactically valid JSON object.

    Reads no field, so it cannot fail on types; arrays, scalars, empty and
    truncated text all give false.
    """
    body = F.col(body) if isinstance(body, str) else body
    probe = F.from_json(body, _SYNTAX_ONLY, _PERMISSIVE)
    return F.coalesce(probe.isNotNull() & probe[CORRUPT].isNull(), F.lit(False)) & _one_value(body)


def decoded_is_object(body: Column | str, decoded: Column) -> Column:
    """Usability of a body already decoded with ``decode``.

    The typed decode settles almost every row; only text it flags (broken syntax
    or a type clash) gets the schema-free syntax check, so a valid object whose
    values do not fit the declared types still counts as an object.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce(
        decoded.isNotNull() & F.when(decoded[CORRUPT].isNull(), _one_value(body)).otherwise(is_json_object(body)),
        F.lit(False))


def body_reason(body: Column | str) -> Column:
    """Why a status-200 body is unusable: ``empty``, ``not_json``, ``not_object``; NULL if usable."""
    body = F.col(body) if isinstance(body, str) else body
    blank = body.isNull() | (F.regexp_replace(body, r"[\s]", "") == "")
    return (
        F.when(blank, F.lit("empty"))
        .when(is_json_object(body), F.lit(None).cast("string"))
        .when(_is_json_scalar_or_array(body), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def _is_json_scalar_or_array(body: Column) -> Column:
    # Valid JSON that is an array or a scalar: wrap it as an object member and check
    # the syntax again (catches values the variant parser rejects, e.g. duplicate keys).
    return is_json_object(F.concat(F.lit('{"v":'), body, F.lit("}"))) & _one_value(body)


def matchday_of(season: Column) -> Column:
    """The current matchday of a season struct under either spelling (``currentMatchDay`` first)."""
    return F.coalesce(season["currentMatchDay"], season["currentMatchDayAlt"])


def encode(col: Column, keep_nulls: bool = True) -> Column:
    """JSON text of a struct; NULL members are written as ``null`` unless told otherwise."""
    return F.to_json(col, {"ignoreNullFields": "false" if keep_nulls else "true"})


def canonical(body: Column | str) -> Column:
    """A canonical text of a JSON value: member order, white space and escape style
    do not matter, array order does. Whole numbers below ten million count the same with an exponent."""
    body = F.col(body) if isinstance(body, str) else body
    # Numbers with an exponent come back as 100.0; strings are matched first and kept.
    plain = F.regexp_replace(F.to_json(F.try_parse_json(body)), r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|\.0(?=[,\]}]|$)', "$1")
    # Objects with a repeated key do not parse as variants; their text stands as is.
    return F.coalesce(plain, body)


def decode_fenced(df, text: str, schema: T.StructType, out: str):
    """Add ``out`` (the decoded struct) and ``<out>_ok`` (text is one JSON object) to ``df``.

    The parse runs once per row inside a one-element generator, so later filters on
    the decoded value cannot be rewritten into a second parse below it.
    """
    parsed = df.select("*", F.explode(F.array(decode(F.col(text), schema))).alias("_decoded"))
    return (parsed.withColumn(f"{out}_ok", decoded_is_object(F.col(text), F.col("_decoded")))
            .withColumn(out, F.col("_decoded").dropFields(CORRUPT)).drop("_decoded"))
