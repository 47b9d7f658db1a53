"""Message payloads: UTF-8 decoding, JSON tick parsing and encoding, arrival keys.

Parsing follows one fixed rule set for a tick payload. The payload text is
read as one JSON object with the fields symbol, price, volume, timestamp and
event_id; other fields are ignored. Null, empty, invalid or non-object JSON
yields five nulls. A field is null when missing, JSON null or of the wrong
kind: price must be a JSON number (``NaN`` and ``Infinity`` tokens included),
volume a JSON integer within 32 bits, symbol, timestamp and event_id JSON
strings, except that a number in symbol is kept as its text.

``from_json`` does almost all of this in the JVM. It is looser in four rare
cases, which are caught without a second parse of ordinary rows: text after
the object, a quoted ``"NaN"`` price, and a number, boolean, object or
array where text is expected. Only rows that look like one of those are
read again: inside a larger object to see whether the payload ends with its
own, or as a VARIANT to learn the JSON kind of a field.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from candlewick.schemas import TICK, TICK_FIELDS

# Spark's JSON reader allows single-quoted strings by default; JSON does not.
JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Text that a non-string JSON token turns into when read as a string field.
_NUMBER_TOKEN = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"
_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


# Text whose characters are the bytes of a payload: ASCII, a valid UTF-8 sequence of several bytes, or any other byte.
_BYTES = (r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
          r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}|[\x80-\xFF]")
_REPLACEMENT = "\ufffd".encode().decode("latin-1")


def decode_utf8(raw: Column) -> Column:
    """Bytes as UTF-8 text; each byte outside a valid sequence becomes U+FFFD. Null stays null."""
    parts = F.regexp_extract_all(F.decode(raw, "ISO-8859-1"), F.lit(_BYTES), F.lit(0))
    repaired = F.array_join(F.transform(parts, lambda p: F.when((F.length(p) == 1) & (p >= "\x80"), F.lit(_REPLACEMENT)).otherwise(p)), "")
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(repaired, "ISO-8859-1").cast("string"))


def _looks_structured(c: Column) -> Column:
    return c.isin("true", "false") | c.startswith("{") | c.startswith("[")


_NUMBER_START = list("-0123456789NI")


def _looks_numeric(c: Column) -> Column:
    """Text a number token could have become. Cheap checks first: ordinary
    timestamps contain ':' and ids start with a letter, so the regex runs
    only on the rare rest."""
    return (F.substring(c, 1, 1).isin(_NUMBER_START) & ~c.contains(":")
            & c.rlike(_NUMBER_TOKEN))


def _is_one_value(text: Column) -> Column:
    """Whether JSON text has nothing after its first value. Spark's reader stops there, so the text is
    read as the only element of an array, and as the field of an object, with another field behind it.
    What closes the array cannot close the object as well."""
    element = F.from_json(F.concat(F.lit('{"values":['), text, F.lit('],"end":1}')),
                          "values array<string>, end int", JSON_READ_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "value string, end int", JSON_READ_OPTIONS)
    return F.coalesce((F.size(element["values"]) == 1) & (element["end"] == 1) & (field["end"] == 1), F.lit(False))


# NaN and infinities outside quotes, which a VARIANT cannot hold.
_BARE_NON_FINITE = r"(?<=[:\[,\s])(NaN|-?Infinity)(?=[\s,}\]])"


def _json_kind(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def parse_tick(df: DataFrame, text_col: str, out_col: str = "tick") -> DataFrame:
    """Add ``out_col``, a struct of the five tick fields parsed from ``text_col``.

    The struct itself is never null; its fields are null where the payload
    does not carry a usable value. Works on batch and streaming frames.
    """
    text = F.col(text_col)
    parsed = F.col("_tick_parsed")
    # An ordinary payload has one closing brace, its last character.
    ends_at_first_brace = F.locate("}", text) == F.length(text)
    closes_object = (F.substring(text, -1, 1) == F.lit("}")) | text.rlike(r"\}[ \t\n\r]*$")
    sym, ts, eid, price = (parsed[f] for f in ("symbol", "timestamp", "event_id", "price"))
    sym_suspect = _looks_structured(sym)
    ts_suspect = _looks_structured(ts) | _looks_numeric(ts)
    eid_suspect = _looks_structured(eid) | _looks_numeric(eid)
    price_suspect = F.isnan(price) | (F.abs(price) == F.lit(math.inf))
    suspect = (
        F.coalesce(sym_suspect, F.lit(False)) | F.coalesce(ts_suspect, F.lit(False))
        | F.coalesce(eid_suspect, F.lit(False)) | F.coalesce(price_suspect, F.lit(False))
    )
    variant = F.col("_tick_variant")

    def checked(field: str, is_suspect: Column, allowed: str) -> Column:
        kind = _json_kind(variant, field)
        wrong = F.coalesce(is_suspect, F.lit(False)) & kind.isNotNull() & ~kind.rlike(allowed)
        return F.when(~wrong, parsed[field])

    null_tick = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TICK.fields])
    fixed = F.struct(
        checked("symbol", sym_suspect, r"^STRING$|" + _NUMBER_KIND).alias("symbol"),
        checked("price", price_suspect, _NUMBER_KIND).alias("price"),
        parsed["volume"].alias("volume"),
        checked("timestamp", ts_suspect, r"^STRING$").alias("timestamp"),
        checked("event_id", eid_suspect, r"^STRING$").alias("event_id"),
    )
    return (
        df.withColumn("_tick_parsed", F.when(
            closes_object & (ends_at_first_brace | _is_one_value(text)), F.from_json(text, TICK, JSON_READ_OPTIONS)))
        .withColumn("_tick_variant", F.when(
            suspect, F.try_parse_json(F.regexp_replace(text, _BARE_NON_FINITE, "0"))))
        .withColumn(
            out_col,
            F.when(parsed.isNull(), null_tick)
            .when(F.col("_tick_variant").isNotNull(), fixed)
            .otherwise(F.struct(*[parsed[f].alias(f) for f in TICK_FIELDS])),
        )
        .drop("_tick_parsed", "_tick_variant")
    )


_NON_FINITE_PRICE = r'"price":"(NaN|Infinity|-Infinity)"'


def tick_json(symbol: Column, price: Column, volume: Column, timestamp: Column,
              event_id: Column) -> Column:
    """A tick as JSON text with exactly the five fields; nulls are written as null.

    A NaN or infinite price is written as the bare token (``NaN``,
    ``Infinity``), as Python's ``json.dumps`` does, so the text parses back to
    the same value.
    """
    text = F.to_json(
        F.struct(
            symbol.alias("symbol"), price.alias("price"), volume.alias("volume"),
            timestamp.alias("timestamp"), event_id.alias("event_id"),
        ),
        {"ignoreNullFields": "false"},
    )
    non_finite = F.isnan(price) | (F.abs(price) == F.lit(math.inf))
    return F.when(
        F.coalesce(non_finite, F.lit(False)),
        F.regexp_replace(text, _NON_FINITE_PRICE, r'"price":$1'),
    ).otherwise(text)


# Arrival order (time, partition, offset) packed into one DECIMAL(38,0), so
# that min_by / max_by keep a fixed-width buffer and Spark plans a hash
# aggregate instead of a sort aggregate. Layout: 17 digits of biased epoch
# microseconds, 5 digits of partition, 16 digits of offset. Values outside
# these bounds fail loudly rather than being ordered wrongly.
_TIME_BIAS = 10 ** 15
_TIME_LIMIT = 10 ** 17
_PARTITION_LIMIT = 10 ** 5
_OFFSET_LIMIT = 10 ** 16
_TIME_SHIFT = Decimal(_PARTITION_LIMIT * _OFFSET_LIMIT)
_PARTITION_SHIFT = Decimal(_OFFSET_LIMIT)


def arrival_key(ts: Column, partition: Column, offset: Column) -> Column:
    """One comparable DECIMAL(38,0) for the order (ts, partition, offset)."""
    t = F.unix_micros(ts) + F.lit(_TIME_BIAS)
    in_bounds = (
        (t >= 0) & (t < F.lit(_TIME_LIMIT))
        & (partition >= 0) & (partition < F.lit(_PARTITION_LIMIT))
        & (offset >= 0) & (offset < F.lit(_OFFSET_LIMIT))
    )
    dec = "decimal(38,0)"
    key = (
        t.cast(dec) * F.lit(_TIME_SHIFT)
        + partition.cast(dec) * F.lit(_PARTITION_SHIFT)
        + offset.cast(dec)
    ).cast(dec)
    return F.when(in_bounds, key).otherwise(
        F.raise_error(F.lit("arrival order out of range: time, partition or offset"))
    )


def arrival_parts(key: Column) -> tuple[Column, Column, Column]:
    """Unpack an arrival key into (timestamp, partition, offset)."""
    t = F.floor(key / F.lit(_TIME_SHIFT)).cast("long") - F.lit(_TIME_BIAS)
    partition = F.floor((key % F.lit(_TIME_SHIFT)) / F.lit(_PARTITION_SHIFT)).cast("int")
    offset = (key % F.lit(_PARTITION_SHIFT)).cast("long")
    return F.timestamp_micros(t), partition, offset
