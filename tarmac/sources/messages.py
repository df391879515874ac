"""JSON message encoding and decoding.

A message value is one UTF-8 JSON object holding a row's fields under
upper-case names, every value a JSON string of the raw text and NULL sent as
an empty string.  Decoding reads every field as text (a bare JSON number
counts as its text), matching names case-sensitively, then types it:
numeric columns get NULL for text that is empty or not a number, string
columns keep the text as sent.  A value that is not valid UTF-8 holding a
JSON object decodes to NULL in every column.  Everything runs inside the
JVM (``to_json`` / ``from_json``); no Python touches a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.numbers import parse_double, parse_int


def encode_messages(rows: DataFrame, key_column: str | None = None) -> DataFrame:
    """(msg_key, msg_value) for each row, repeated rows included.

    ``msg_key`` is the UTF-8 text of ``key_column`` ('' when NULL), or NULL
    without a key column.
    """
    fields = [F.coalesce(F.col(c), F.lit("")).alias(c.upper()) for c in rows.columns]
    value = F.to_json(F.struct(*fields)).cast("binary")
    key = (F.coalesce(F.col(key_column), F.lit("")).cast("binary") if key_column
           else F.lit(None).cast("binary"))
    return rows.select(key.alias("msg_key"), value.alias("msg_value"))


def message_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_well_formed(value: Column) -> Column:
    """True when the value is UTF-8 text holding exactly one JSON object.

    A JSON parser stops at the end of the first value and ignores what follows.
    So the text must also stand as the only element of an array and as a field of
    an object: text behind it breaks one of the two.
    """
    text, strict = message_text(value), {"allowSingleQuotes": "false"}
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v map<string,string>", strict)["v"].isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & field, F.lit(False))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return parse_int(raw)
    if isinstance(dtype, T.DoubleType):
        return parse_double(raw)
    return raw


def decode_messages(messages: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of ``schema`` from ``msg_value``, with the ``keep`` columns first.

    The JSON text is parsed once per message, as the only element of an array, into
    text fields that come out of a generator (``inline``).  Text behind the object
    breaks that array or adds to it.  Catalyst cannot inline a generator's output
    into later expressions, so filters on decoded columns never copy the
    parser once per field, and the plan stays small.
    """
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]))
    text = message_text(F.col("msg_value"))
    # Only a text that closes the array itself could hide what follows; such rare texts are checked in full.
    whole = F.when(F.contains(text, F.lit("]")), is_well_formed(F.col("msg_value"))).otherwise(F.startswith(F.ltrim(text), F.lit("{")))
    parsed = F.from_json(F.when(whole, F.concat(F.lit("["), text, F.lit("]"))), as_text, {"allowSingleQuotes": "false"})
    empty = F.struct(*[F.lit(None).cast("string").alias(f.name) for f in schema.fields])
    only = F.transform(F.array(parsed), lambda rows: F.coalesce(F.when(F.size(rows) == 1, rows[0]), empty))
    fields = messages.select(*keep, F.inline(only))
    return fields.select(*keep, *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for decoding the topic log.

def _typed_sql(field: str, dtype: T.DataType) -> str:
    return typed_text_sql(f"json_extract_string(j, '$.{field}')", dtype)


def typed_text_sql(raw: str, dtype: T.DataType) -> str:
    """DuckDB expression typing the text ``raw`` as the decoder does."""
    if isinstance(dtype, T.IntegerType):
        return (f"CASE WHEN regexp_full_match(trim({raw}, ' '), '[+-]?[0-9]+') "
                f"THEN TRY_CAST(trim({raw}, ' ') AS INTEGER) END")
    if isinstance(dtype, T.DoubleType):
        return (f"CASE WHEN regexp_full_match(trim({raw}, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST(trim({raw}, ' ') AS DOUBLE) END")
    return raw


def decoded_topic_sql(topic: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> str:
    """DuckDB SQL decoding the messages of ``topic`` into ``schema``."""
    cols = [*keep, *[f"{_typed_sql(f.name, f.dataType)} AS {f.name}" for f in schema.fields]]
    return (
        "SELECT " + ", ".join(cols) + " FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' "
        "THEN v END AS j FROM (SELECT *, decode(msg_value) AS v FROM topic_messages "
        f"WHERE topic = '{topic}') AS t) AS m"
    )


def _decode_flights_sql() -> str:
    from tarmac.schemas import BRONZE_FLIGHT_SCHEMA

    return decoded_topic_sql("flights", BRONZE_FLIGHT_SCHEMA, keep=("partition_no", "msg_offset"))


DECODE_FLIGHT_MESSAGES_SQL = _decode_flights_sql()
