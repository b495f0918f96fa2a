"""From topic messages or snapshot lines to lake rows.

The chain is stateless and identical for batch and streaming input: decode the
message, parse the shipper's envelope, parse the record in its JSON or
single-quoted form, normalise text, type the measures, flatten the two airports
and bucket the Paris wall clock.  Nothing is filtered: input that does not parse
becomes a row of NULLs with ``on_ground`` false, as the stream has always
stored it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.clock import DEFAULT_ZONE, local_buckets
from aerolake.functions.values import as_double, as_long, null_if_sentinel
from aerolake.schemas import AIRPORT_FIELDS, AIRPORT_TEXT, LAKE_COLUMNS, RECORD_TEXT

# Both formats are parsed as the first of two elements of an array. The second holds a hash of the
# text, so whatever follows a record breaks the array, makes it longer or hides this last element.
_RECORD = f"array<{RECORD_TEXT.simpleString()[:-1]},_end:string>>"
_ENVELOPE = "array<struct<message: variant, _end: string>>"


def decode_value(value) -> Column:
    """Kafka ``value`` bytes as text; NULL where they are not UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(v.cast("string"))


def _end(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _elements(text: Column, schema: str, quotes: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(', {"_end": "'), _end(text), F.lit('"}]')), schema, {"allowSingleQuotes": quotes})


def _only(elements: Column, text: Column) -> Column:
    """The first of exactly two elements, the second being the text's end; else NULL."""
    return F.when((F.size(elements) == 2) & (F.get(elements, F.lit(1))["_end"] == _end(text)), F.get(elements, F.lit(0)))


def envelope_message(text: Column) -> Column:
    """The ``message`` of the shipper's envelope; NULL unless the text is one JSON object with a string there."""
    return _message(_elements(text, _ENVELOPE, "false"), text)


def _message(elements: Column, text: Column) -> Column:
    found = _only(elements, text)["message"]
    return F.when(F.schema_of_variant(found) == "STRING", found.cast("string"))


def normalize_text(rec: Column) -> list:
    """The four identity columns, lower-cased; an airline name reading ``null`` becomes NULL.

    Nothing is trimmed and airport text keeps its case.
    """
    return [
        F.lower(rec["aircraft_id"]).alias("aircraft_id"),
        F.lower(rec["aircraft_code"]).alias("aircraft_code"),
        F.lower(rec["airline_iata"]).alias("airline_iata"),
        null_if_sentinel(F.lower(rec["airline_name"])).alias("airline_name"),
    ]


def cast_measures(rec: Column) -> list:
    """Position and time as double; ``on_ground`` true only when it equals 1 (never NULL)."""
    return [
        as_double(rec["latitude"]).alias("current_lat"),
        as_double(rec["longitude"]).alias("current_lon"),
        F.coalesce(as_double(rec["on_ground"]) == 1, F.lit(False)).alias("on_ground"),
        as_double(rec["time"]).alias("time"),
    ]


def flatten_airport(ap: Column, end: str) -> list:
    """Seven typed ``<end>_airport_*`` columns; a NULL airport gives seven NULLs.

    ``alt`` goes through double so that '12.7' becomes 12 and 'N/A' NULL.
    """
    return [
        ap["name"].alias(f"{end}_airport_name"),
        ap["iata"].alias(f"{end}_airport_iata"),
        ap["icao"].alias(f"{end}_airport_icao"),
        as_double(ap["lat"]).alias(f"{end}_airport_lat"),
        as_double(ap["lon"]).alias(f"{end}_airport_lon"),
        ap["country"].alias(f"{end}_airport_country"),
        as_long(ap["alt"]).alias(f"{end}_airport_alt"),
    ]


def record_to_lake_columns(rec: Column, destination: Column, origin: Column,
                           zone: str = DEFAULT_ZONE) -> list:
    """The 27 lake columns of a parsed record and its two parsed airports.

    A NULL record gives NULLs everywhere and ``on_ground`` false.
    """
    buckets = local_buckets(as_double(rec["time"]), zone)
    return (normalize_text(rec) + cast_measures(rec)
            + flatten_airport(destination, "destination") + flatten_airport(origin, "origin")
            + [buckets[c].alias(c) for c in ("day", "hour", "quarter", "minute")]
            + [as_long(rec["ground_speed"]).alias("ground_speed")])


def parse_messages_stage(messages: DataFrame, keep=()) -> DataFrame:
    """``keep`` plus ``_env_ok`` and ``_text`` (the record text of a readable envelope).

    Each parse sits in its own projection and is referenced only through its
    output column, so Spark evaluates it once per row.
    """
    keep = list(keep)
    value = decode_value("value")
    env = messages.select(*keep, value.alias("_value"), _elements(value, _ENVELOPE, "false").alias("_env"))
    text = env.select(*keep, F.explode(F.array(_message(F.col("_env"), F.col("_value")))).alias("_text"))
    return text.select(*keep, F.col("_text").isNotNull().alias("_env_ok"), "_text")


def parse_records_stage(df: DataFrame, text_col: str, keep=()) -> DataFrame:
    """``keep`` plus ``_rec`` (record, NULL if unreadable) and ``_dest`` / ``_orig`` airports.

    A text is unreadable unless it is one record in JSON or single-quoted form: cut short, empty,
    followed by anything, or holding Python-only tokens such as ``None``, ``True`` or ``\\x`` escapes.

    The readable record comes out of a one-element ``explode``: a generator's
    output is never inlined into later filters, so a filter on parsed fields
    cannot drag the parsing into itself once per reference.
    """
    keep = list(keep)
    parsed = df.select(*keep, F.col(text_col).alias("_line"), _elements(F.col(text_col), _RECORD, "true").alias("_r"))
    pinned = parsed.select(*keep, F.explode(F.array(_only(F.col("_r"), F.col("_line")))).alias("_rec"))
    return pinned.select(*keep, "_rec", *[
        F.from_json(F.col(f"_rec.{end}_airport_iata"), AIRPORT_TEXT, {"mode": "PERMISSIVE"}).alias(out)
        for end, out in (("destination", "_dest"), ("origin", "_orig"))])


def _lake_columns(zone: str) -> list:
    return record_to_lake_columns(F.col("_rec"), F.col("_dest"), F.col("_orig"), zone)


def lines_to_lake(lines: DataFrame, line_col: str = "line", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Snapshot lines (one record per line, no envelope) to lake rows, one per line."""
    return parse_records_stage(lines, line_col).select(*_lake_columns(zone))


def messages_to_lake(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Kafka-shaped rows (``value`` binary) to lake rows, one per message."""
    return parse_records_stage(parse_messages_stage(messages), "_text").select(*_lake_columns(zone))


def parsed_messages(messages: DataFrame, zone: str = DEFAULT_ZONE, keep=("offset", "timestamp")) -> DataFrame:
    """Lake columns plus ``parsed`` (the record was readable) and the chosen Kafka columns."""
    keep = list(keep)
    staged = parse_records_stage(parse_messages_stage(messages, keep), "_text", keep)
    return staged.select(*keep, F.col("_rec").isNotNull().alias("parsed"), *_lake_columns(zone))


def with_message_problem(messages: DataFrame, keep) -> DataFrame:
    """``keep`` plus ``reason``: ``envelope``, ``record`` or NULL for a message the ingest can read."""
    keep = list(keep)
    staged = parse_records_stage(parse_messages_stage(messages, keep), "_text", keep + ["_env_ok"])
    reason = F.when(~F.col("_env_ok"), F.lit("envelope")).when(F.col("_rec").isNull(), F.lit("record"))
    return staged.select(*keep, reason.alias("reason"))


def enriched_to_lake(enriched: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Enriched feed rows (typed, with airport structs) laid out as lake rows."""
    buckets = local_buckets(F.col("time"), zone)

    def airport(end):
        ap = F.col(f"{end}_airport")
        return [ap[f].alias(f"{end}_airport_{f}") for f in AIRPORT_FIELDS]

    return enriched.select(
        F.lower("aircraft_id").alias("aircraft_id"),
        F.lower("aircraft_code").alias("aircraft_code"),
        F.lower("airline_iata").alias("airline_iata"),
        null_if_sentinel(F.lower("airline_name")).alias("airline_name"),
        F.col("latitude").cast("double").alias("current_lat"),
        F.col("longitude").cast("double").alias("current_lon"),
        F.coalesce(F.col("on_ground") == 1, F.lit(False)).alias("on_ground"),
        F.col("time").cast("double").alias("time"),
        *airport("destination"), *airport("origin"),
        *[buckets[c].alias(c) for c in ("day", "hour", "quarter", "minute")],
        F.col("ground_speed").cast("long").alias("ground_speed"),
    ).select(*LAKE_COLUMNS)


