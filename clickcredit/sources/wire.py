"""Decode and validate wire messages (keyed UTF-8 JSON envelopes).

A message value is one JSON object carrying the fields of a click or a
checkout.  Decoding is strict about types, as a fail-fast JSON decoder would
be: an integer field sent as a quoted string is malformed, a number is fine for
a floating-point field, and the event time must be text in the exact layout
``yyyy-MM-dd HH:mm:ss.SSS`` (UTC).  Absent fields and JSON ``null`` give NULL;
unknown fields are ignored.

``from_json`` reads every message and settles the plain ones: a flat object whose
fields have the declared types.  It takes numbers for text and reads past some
errors, so any other message is parsed into a VARIANT too (``try_parse_json``),
which gives each field's JSON type (``schema_of_variant``) and its numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from clickcredit.functions.partitions import spread
from clickcredit.functions.time import format_event_time, parse_event_time
from clickcredit.schemas import CHECKOUT_FIELDS, CLICK_FIELDS, TOPIC_CHECKOUTS, TOPIC_CLICKS

FIELDS_BY_TOPIC = {TOPIC_CLICKS: CLICK_FIELDS, TOPIC_CHECKOUTS: CHECKOUT_FIELDS}

# Reject reasons, in the order they are tested.
NOT_JSON, BAD_TYPE, BAD_TIME = "not_json", "bad_type", "bad_time"

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _type_ok(jtype: Column, dtype: T.DataType) -> Column:
    """Is a JSON value of variant type ``jtype`` acceptable for ``dtype``?"""
    absent = jtype.isNull() | (jtype == F.lit("VOID"))
    if isinstance(dtype, (T.StringType, T.TimestampType)):
        ok = jtype == F.lit("STRING")
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = jtype.isin(_INTEGER_TYPES)
    else:  # floating point: any JSON number
        ok = jtype.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | jtype.startswith("DECIMAL")
    return absent | ok


def _wire_struct(fields: list[tuple[str, T.DataType]]) -> str:
    """The payload as a struct type, event times kept as text for strict parsing.

    ``_bad`` is filled when some value does not have its declared type.
    """
    parts = [f"`{n}`: {'string' if isinstance(t, T.TimestampType) else t.simpleString()}"
             for n, t in fields]
    return "struct<" + ", ".join([*parts, "`_bad`: string"]) + ">"


_STRICT = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _plain(text: Column, fields: list[tuple[str, T.DataType]]) -> Column:
    """Is ``text``, parsed into ``_p`` and ``_time_<field>``, a message that needs no look at its JSON types?

    It is one object with nothing around it: its first closing brace is its end.  What
    follows the last mention of a text field is its text in quotes, and no field name
    is written with escapes.
    """
    escaped_name = text.contains("\\") & text.rlike(r'(?s)\\.(?:[^"\\]|\\.)*+"\s*:')
    alone = text.startswith("{") & (F.concat(F.substring_index(text, "}", 1), F.lit("}")) == text)
    plain = F.col("_p._bad").isNull() & alone & F.is_valid_utf8(text) & ~escaped_name
    for name, dtype in fields:
        value = F.col(f"_p.{name}")
        if isinstance(dtype, T.TimestampType):
            plain = plain & (value.isNull() | F.col(f"_time_{name}").isNotNull())
        if isinstance(dtype, (T.StringType, T.TimestampType)):
            after = F.substring_index(text, f'"{name}"', -1)
            plain = plain & (value.isNull() | after.startswith(': "') | after.startswith(':"'))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            plain = plain & (value.isNull() | (value != 0))  # the parsers differ in the sign of zero
    return F.coalesce(plain, F.lit(False))


def with_validation(envelope: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add ``_p`` (payload struct), ``_time_<field>`` (event times), ``_v`` (the parsed value in an
    array, NULL for plain messages) and ``reject_reason`` (NULL when the message decodes).

    The top-level object is cast once to ``map<string, variant>`` and every
    field's JSON type is read from it with one ``transform_values``; a value
    that is not an object yields no map.  Keeping the expressions this compact
    keeps the generated code small.
    """
    # Of a field that a message names twice, the last value counts.
    envelope.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("message_value").cast("string")
    df = envelope.withColumn("_p", F.from_json(text, _wire_struct(fields), _STRICT))
    times = {name: parse_event_time(F.col(f"_p.{name}")) for name, dtype in fields if isinstance(dtype, T.TimestampType)}
    df = df.withColumns({f"_time_{name}": time for name, time in times.items()}).withColumn("_plain", _plain(text, fields))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    df = df.withColumn("_v", F.when(~F.col("_plain") & F.is_valid_utf8(text), listed))
    # The parser ignores what follows a complete array.  Only text with a bracket can
    # end the array early; it is one value if it also parses as a member of an object.
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    second = F.try_variant_get("_v", "$[1]", "variant")
    alone = F.when(text.contains("]"), member.isNotNull()).otherwise(second.isNull())
    types = F.transform_values(F.try_variant_get("_v", "$[0]", "map<string,variant>"),
                               lambda _k, x: F.schema_of_variant(x))
    df = df.withColumn("_types", F.when(F.col("_v").isNotNull() & alone, types))
    type_ok = F.lit(True)
    time_ok = F.lit(True)
    for name, dtype in fields:
        jt = F.col("_types")[name]
        type_ok = type_ok & _type_ok(jt, dtype)
        if name in times:
            time_ok = time_ok & (F.col(f"_p.{name}").isNull() | (jt != F.lit("STRING")) | F.col(f"_time_{name}").isNotNull())
    reason = (F.when(F.col("_plain"), F.lit(None))
              .when(F.col("_types").isNull(), F.lit(NOT_JSON))
              .when(~type_ok, F.lit(BAD_TYPE))
              .when(~time_ok, F.lit(BAD_TIME)))
    # A filter on a generated column stays above the steps that make it; pushed
    # below them, it would parse the message anew for every field that it tests.
    df = df.withColumn("_reason", reason)
    return df.withColumn("reject_reason", F.explode(F.array("_reason"))).drop("_types", "_reason", "_plain")


def decode_messages(envelope: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one topic, one per message, with a ``malformed`` flag.

    Malformed rows keep their envelope columns (including the raw bytes in
    ``message_value``) and carry NULL in every payload column.
    """
    fields = FIELDS_BY_TOPIC[topic]
    df = with_validation(spread(envelope.where(F.col("topic") == topic)), fields)
    malformed = F.col("reject_reason").isNotNull()
    # One conditional on the whole payload struct instead of one per field.
    df = df.withColumn("_p", F.when(~malformed, F.col("_p")))
    payload = []
    for name, dtype in fields:
        value = F.col(f"_p.{name}")
        if isinstance(dtype, T.TimestampType):
            value = F.when(~malformed, F.col(f"_time_{name}"))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            parsed = F.try_variant_get("_v", f"$[0].{name}", dtype.simpleString())
            value = F.when(F.col("_v").isNull(), value).when(~malformed, parsed)
        payload.append(value.cast(dtype).alias(name))
    return df.select(
        *payload,
        F.col("message_key").cast("string").alias("message_key"),
        "topic_partition", "topic_offset", "arrival_time",
        malformed.alias("malformed"),
        "message_value",
    )


def decode_clicks(envelope: DataFrame) -> DataFrame:
    return decode_messages(envelope, TOPIC_CLICKS)


def decode_checkouts(envelope: DataFrame) -> DataFrame:
    return decode_messages(envelope, TOPIC_CHECKOUTS)


def validated(envelope: DataFrame) -> DataFrame:
    """Envelopes of both topics, each checked against its own topic's schema."""
    env = spread(envelope)
    return with_validation(env.where(F.col("topic") == TOPIC_CLICKS), CLICK_FIELDS).drop("_p").unionByName(
        with_validation(env.where(F.col("topic") == TOPIC_CHECKOUTS), CHECKOUT_FIELDS).drop("_p"))


def rejects(envelope: DataFrame) -> DataFrame:
    """Every message a strict decode would stop at, with the first failing reason."""
    return (validated(envelope)
            .where(F.col("reject_reason").isNotNull())
            .select("topic", "topic_partition", "topic_offset",
                    F.col("reject_reason").alias("reason")))


def strict_decode(envelope: DataFrame, topic: str) -> DataFrame:
    """Fail-fast decode: raises when any message of the topic is malformed.

    The check is a filter, so it runs for every message whatever columns the
    caller keeps.
    """
    decoded = decode_messages(envelope, topic)
    where = F.concat(F.lit("malformed message at "), F.col("topic_partition").cast("string"),
                     F.lit(":"), F.col("topic_offset").cast("string"))
    ok = F.when(F.col("malformed"), F.raise_error(where).cast("boolean")).otherwise(F.lit(True))
    return decoded.where(ok).drop("malformed")


def landed(decoded: DataFrame) -> DataFrame:
    """Decoded, well-formed rows in the layout of a landed log."""
    return decoded.where(~F.col("malformed")).drop("malformed", "message_key", "message_value")


def encode_events(df: DataFrame, topic: str) -> DataFrame:
    """Rows to keyed wire messages: UTF-8 JSON value, user id as the UTF-8 key.

    JSON ``null`` stands for NULL; the event time is written as wire text.
    """
    fields = FIELDS_BY_TOPIC[topic]
    values = []
    for name, dtype in fields:
        c = F.col(name)
        if isinstance(dtype, T.TimestampType):
            c = format_event_time(c)
        values.append(c.alias(name))
    body = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return df.select(
        F.lit(topic).alias("topic"),
        F.col("user_id").cast("string").cast("binary").alias("message_key"),
        F.encode(body, "UTF-8").alias("message_value"),
        *[c for c in ("topic_partition", "topic_offset") if c in df.columns],
    )


def clicks_source(envelope: DataFrame, mode: str = "FAILFAST") -> DataFrame:
    """Typed clicks from envelopes: ``FAILFAST`` stops at the first malformed
    message; ``PERMISSIVE`` keeps it, flagged, with NULL payload columns."""
    return _source(envelope, TOPIC_CLICKS, mode)


def checkouts_source(envelope: DataFrame, mode: str = "FAILFAST") -> DataFrame:
    """Typed checkouts from envelopes, with the same modes as :func:`clicks_source`."""
    return _source(envelope, TOPIC_CHECKOUTS, mode)


def _source(envelope: DataFrame, topic: str, mode: str) -> DataFrame:
    if mode.upper() == "FAILFAST":
        return strict_decode(envelope, topic)
    if mode.upper() == "PERMISSIVE":
        return decode_messages(envelope, topic)
    raise ValueError(f"unknown decode mode {mode!r}")
