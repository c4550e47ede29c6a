"""Raw message feeds: JSON lines, batch or streaming, and their parsing.

A feed line is one JSON object as the service sent it: a message, or a
``{"delete": …}`` / ``{"limit": …}`` notice.  Lines may be cut short, empty,
redelivered, or carry JSON null, objects or strings where text is expected.
Parsing never fails: a line that is not exactly one JSON object is kept with
its raw value in ``corrupt_record``.

Lines are parsed into a VARIANT, which, unlike a fixed schema, tells a JSON
null from a missing key and a string from an object, so each field can be
typed strictly (a string id is no id).  Duplicate keys are accepted and the
last one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordsurge.functions.time import parse_created_at
from wordsurge.sources.tables import ANY_AGE, stream_glob

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PARSED_COLUMNS = ["line_id", "kind", "id", "created_at", "ts", "text", "text_kind", "reply_to",
                  "user_id", "user_lang", "user_location", "user_text", "lon", "lat",
                  "corrupt_record"]

_INTEGER = "BIGINT"
_NUMBERS = ("BIGINT", "DOUBLE", "FLOAT")


def source_message_stream(spark: SparkSession, path: str | None = None,
                          max_files_per_trigger: int | None = None, format: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """The feed as an unbounded stream of lines: line_id, feed_partition, arrival_ts, value.

    ``format="parquet"``: ``path`` is a landing folder of Parquet files (or one
    file) with those columns; new files are picked up as they land, however old
    they are.

    ``format="kafka"``: ``options`` are the Kafka source options (servers,
    topic); the topic partition becomes ``feed_partition``, the record time
    ``arrival_ts``, and partition and offset together the ``line_id``.  Needs
    the Spark Kafka connector.

    Read progress is kept by the checkpoint of the query that consumes it.
    """
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select(
            (F.col("offset") * F.lit(1 << 16) + F.col("partition")).alias("line_id"),
            F.col("partition").alias("feed_partition"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    if format != "parquet":
        raise ValueError(f"unsupported feed format {format!r}; use 'parquet' or 'kafka'")
    reader = spark.readStream.schema(FEED_SCHEMA).options(**ANY_AGE, **(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string(v: Column) -> Column:
    return F.when(_type(v) == "STRING", F.variant_get(v, "$", "string"))


def _integer(v: Column) -> Column:
    return F.when(_type(v) == _INTEGER, F.variant_get(v, "$", "bigint"))


def _number(v: Column) -> Column:
    t = _type(v)
    numeric = t.isin(*_NUMBERS) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def _kind_of(v: Column) -> Column:
    """'value' for a string, 'null' for JSON null, 'missing', or 'other'."""
    return (F.when(v.isNull(), "missing")
            .when(F.is_variant_null(v), "null")
            .when(_type(v) == "STRING", "value")
            .otherwise("other"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parses feed lines; keeps the line's columns and adds the parsed ones.

    Added: kind, id, created_at, ts, text, text_kind, reply_to, user_id,
    user_lang, user_location, user_text, lon, lat, corrupt_record, deleted_id
    (the message that a delete notice names), and the
    helper kinds user_location_kind and user_text_kind ('value', 'null',
    'missing' or 'other') that select_text_field needs.

    Sets the session option ``spark.sql.variant.allowDuplicateKeys`` so that a
    repeated key parses, with the last value winning.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    trimmed = F.expr("trim(BOTH ' \t\r\n' FROM value)")
    # The parser stops at the end of the first value and ignores what follows.
    # As the only element of an enclosing list, a line has to be one object and
    # nothing else; a line that could close that list itself is checked again.
    whole = trimmed.startswith("{") & trimmed.endswith("}")
    listed = F.when(whole, F.try_parse_json(F.concat(F.lit('{"x":['), trimmed, F.lit("]}"))))
    closing = trimmed.rlike(r"\]\s*\}\s*\{") & F.try_parse_json(F.concat(F.lit('{"x":'), trimmed, F.lit("}"))).isNull()
    # The document is parsed once per line.  A generator is an optimization
    # barrier: filters on parsed fields stay above it instead of being pushed
    # down with the parse copied into them.
    df = lines.select(*lines.columns, F.explode(F.array(F.when(~closing, listed))).alias("_listed"))
    v = F.col("_listed")
    # Text that starts with '{' and parses is an object; no need to derive the
    # whole document's schema to know it.
    is_object = v.isNotNull() & _field(v, "$.x[1]").isNull()
    kind = (F.when(_field(v, "$.x[0].delete").isNotNull(), "delete")
            .when(_field(v, "$.x[0].limit").isNotNull(), "limit")
            .otherwise("message"))
    # Each JSON path is extracted once into its own column; the typed
    # columns below refer to those instead of walking the document again.
    paths = {
        "_id": "$.x[0].id", "_created": "$.x[0].created_at", "_text": "$.x[0].text",
        "_reply": "$.x[0].in_reply_to_user_id", "_uid": "$.x[0].user.id", "_ulang": "$.x[0].user.lang",
        "_uloc": "$.x[0].user.location", "_utext": "$.x[0].user.text",
        "_lon": "$.x[0].coordinates.coordinates[0]", "_lat": "$.x[0].coordinates.coordinates[1]",
        "_coords": "$.x[0].coordinates.coordinates", "_deleted": "$.x[0].delete.status.id",
    }
    df = df.select(
        *lines.columns,
        F.when(is_object, kind).alias("kind"),
        is_object.alias("_ok"),
        *[F.when(is_object, _field(v, path)).alias(name) for name, path in paths.items()],
    )
    msg = F.col("kind") == "message"

    def m(c: Column) -> Column:
        return F.when(msg, c)

    coords = F.col("_coords")
    two = (_type(coords).startswith("ARRAY")
           & (F.size(F.try_variant_get(coords, "$", "array<variant>")) == 2))
    df = df.select(
        *lines.columns, "kind", "_ok", "_text", "_uloc", "_utext",
        m(_integer(F.col("_id"))).alias("id"),
        F.when(F.col("kind") == "delete", _integer(F.col("_deleted"))).alias("deleted_id"),
        m(_string(F.col("_created"))).alias("created_at"),
        m(_integer(F.col("_reply"))).alias("reply_to"),
        m(_integer(F.col("_uid"))).alias("user_id"),
        m(_string(F.col("_ulang"))).alias("user_lang"),
        F.when(msg & two, _number(F.col("_lon"))).alias("_lon_n"),
        F.when(msg & two, _number(F.col("_lat"))).alias("_lat_n"),
    )
    has_point = F.col("_lon_n").isNotNull() & F.col("_lat_n").isNotNull()
    out = df.select(
        *lines.columns,
        "kind", "id", "created_at",
        parse_created_at(F.col("created_at")).alias("ts"),
        m(_string(F.col("_text"))).alias("text"),
        m(_kind_of(F.col("_text"))).alias("text_kind"),
        "reply_to", "user_id", "user_lang",
        m(_string(F.col("_uloc"))).alias("user_location"),
        m(_string(F.col("_utext"))).alias("user_text"),
        F.when(has_point, F.col("_lon_n")).alias("lon"),
        F.when(has_point, F.col("_lat_n")).alias("lat"),
        F.when(~F.col("_ok"), F.col("value")).alias("corrupt_record"),
        m(_kind_of(F.col("_uloc"))).alias("user_location_kind"),
        m(_kind_of(F.col("_utext"))).alias("user_text_kind"),
        "deleted_id",
    )
    return out


def parse_messages(lines: DataFrame, on_error: str = "keep") -> DataFrame:
    """The parsed columns of each line, one row per line (see ``parse_lines``).

    ``on_error``: 'keep' holds a malformed line in ``corrupt_record``; 'drop'
    leaves it out; 'fail' stops the job at the first malformed line.
    """
    parsed = parse_lines(lines).select(*PARSED_COLUMNS)
    bad = F.col("corrupt_record").isNotNull()
    if on_error == "keep":
        return parsed
    if on_error == "drop":
        return parsed.where(~bad)
    if on_error == "fail":
        failed = F.raise_error(F.concat(F.lit("malformed feed line "), F.col("line_id").cast("string")))
        return parsed.where(F.when(bad, failed.cast("boolean")).otherwise(F.lit(True)))
    raise ValueError(f"unknown on_error {on_error!r}; use 'keep', 'drop' or 'fail'")


def archive_as_json_lines(posts: DataFrame) -> DataFrame:
    """Archive rows as feed-style JSON message lines: ``post_id``, ``value``.

    One line per row, repeats included; every null is written as JSON null,
    so the lines can feed the same parsing path as the live feed.
    """
    user = F.when(
        F.col("author").isNotNull(),
        F.struct(F.col("author.id").alias("id"), F.col("author.screen_name").alias("screen_name"),
                 F.col("author.lang").alias("lang"), F.col("author.location").alias("location"),
                 F.col("author.text").alias("text")),
    )
    coords = F.when(
        F.col("coordinates").isNotNull(),
        F.struct(F.col("coordinates.type").alias("type"),
                 F.col("coordinates.coordinates").alias("coordinates")),
    )
    doc = F.struct(
        "created_at", F.col("post_id").alias("id"), "text", "lang", "in_reply_to_user_id",
        user.alias("user"), coords.alias("coordinates"),
    )
    return posts.select("post_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))
