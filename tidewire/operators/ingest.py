"""From envelope bytes to typed, validated articles.

decode → parse → coerce → (assign ids) → validate → stamp → analytics rows.
Every step is a projection, so the whole chain runs inside one
whole-stage-codegen span per partition, with no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire import schemas
from tidewire.functions import (
    format_iso_micros, is_uuid_shaped, normalize_id, parse_iso_instant, parse_tags, ts_literal,
    url_uuid, utc_date,
)
from tidewire.settings import KNOWN_CATEGORIES

COORDINATES = ("partition", "offset", "timestamp")
REQUIRED = ("title", "description", "url")


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, keeping topic and the message coordinates."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")


def parse_articles(decoded: DataFrame) -> DataFrame:
    """The ten wire fields of the JSON value, plus ``parse_status``.

    Parsing is permissive: a missing field or JSON null gives null, unknown
    fields are ignored, and a non-string value arrives as its compact JSON
    text, a number as it was written.  ``empty`` marks a null or empty value,
    ``corrupt`` anything that is not exactly one JSON object.

    The parser stops where a value ends, whatever follows.  So the text is
    parsed as the first of two array elements: with anything after its
    object, the array is broken or has another length.

    The per-status counts are recorded as observed metrics (named
    ``parse_articles_<token>``, visible to query listeners and in streaming
    progress).  The observation also keeps Catalyst from pushing later
    filters on parsed fields beneath the parser, which would parse every
    value twice.
    """
    both = F.from_json(F.concat(F.lit("["), "value", F.lit(",{}]")), T.ArrayType(schemas.WIRE), {"mode": "PERMISSIVE"})
    parsed = decoded.select("key", "partition", "offset", "timestamp", "value", both.alias("_both"))
    status = (F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty"))
              .when((F.size("_both") == 2) & F.col("_both")[0].isNotNull(), F.lit("ok"))
              .otherwise(F.lit("corrupt")))
    parsed = parsed.withColumn("parse_status", status).observe(
        f"parse_articles_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("parse_status") == "corrupt").alias("corrupt"),
        F.count_if(F.col("parse_status") == "empty").alias("empty"))
    ok = F.col("parse_status") == "ok"
    fields = [F.when(ok, _as_written(F.col("_both")[0][n], n)).alias(n) for n in schemas.WIRE_FIELDS]
    return parsed.select("key", "partition", "offset", "timestamp", *fields, "parse_status", "value")


def _as_written(parsed: Column, name: str) -> Column:
    """The parser rewrites fractions (1.50 becomes 1.5): take such a number from the message text.

    The conditions are nested, as Spark may evaluate both sides of an AND, and would then search every text for every field.
    """
    written = F.regexp_extract("value", rf"""["']{name}["']\s*:\s*(-?[0-9][0-9.eE+-]*)""", 1)
    same = written.try_cast("double") == parsed.try_cast("double")
    rewritten = (F.octet_length(parsed) <= 32) & parsed.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    return F.when(rewritten, F.when(same, written).otherwise(parsed)).otherwise(parsed)


def coerce_article_types(parsed: DataFrame) -> DataFrame:
    """Typed fields: normalised ids, UTC instants and tag lists; ``published_text`` keeps the text."""
    return parsed.select(
        normalize_id(F.col("id")).alias("id"), "key", "title", "description", "author", "url",
        parse_iso_instant(F.col("published")).alias("published"), "category",
        parse_iso_instant(F.col("processing_timestamp")).alias("processing_timestamp"),
        "language", parse_tags(F.col("tags")).alias("tags"),
        "partition", "offset", "timestamp",
        F.col("published").alias("published_text"), "parse_status", "value")


def assign_missing_ids(parsed: DataFrame) -> DataFrame:
    """Fill a null id with the UUID-shaped MD5 of the url; ``assigned`` marks filled rows."""
    fill = F.col("id").isNull() & F.col("url").isNotNull()
    return parsed.withColumn("assigned", fill).withColumn(
        "id", F.when(fill, url_uuid(F.col("url"))).otherwise(F.col("id")))


def validation_errors(check_uuid: bool = True) -> Column:
    """The ordered reasons a typed row fails; [] for a valid row."""
    if_ = F.when
    id_error = if_(F.col("id").isNull(), F.lit("missing_id"))
    if check_uuid:
        id_error = id_error.when(~is_uuid_shaped(F.col("id")), F.lit("bad_id"))
    reasons = F.array(
        id_error,
        *[if_(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED],
        if_(F.col("published_text").isNull(), F.lit("missing_published"))
        .when(F.col("published").isNull(), F.lit("bad_published")),
        if_(F.col("language").isNull(), F.lit("missing_language")),
    )
    return (F.when(F.col("parse_status") != "ok", F.array(F.lit("corrupt_json")))
            .otherwise(F.array_compact(reasons)))


def validate_articles(typed: DataFrame, as_of, check_uuid: bool = True) -> DataFrame:
    """Add ``errors``; valid rows get defaults (tags [] and processing time ``as_of``)."""
    with_errors = typed.withColumn("errors", validation_errors(check_uuid))
    valid = F.size("errors") == 0
    return (with_errors
            .withColumn("tags", F.when(valid, F.coalesce("tags", F.array().cast("array<string>")))
                        .otherwise(F.col("tags")))
            .withColumn("processing_timestamp",
                        F.when(valid, F.coalesce("processing_timestamp", ts_literal(as_of)))
                        .otherwise(F.col("processing_timestamp"))))


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("errors") == 0)


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("errors") > 0)


def rejected_records(validated: DataFrame) -> DataFrame:
    """The quarantine shape: coordinates, key and value text, and the reasons."""
    return rejected_rows(validated).select(*[F.col(f.name) for f in schemas.REJECTED.fields])


def stamp_processing_time(df: DataFrame, as_of) -> DataFrame:
    """Overwrite processing_timestamp with the one batch time, whatever was sent."""
    return df.withColumn("processing_timestamp", ts_literal(as_of))


def to_analytics_rows(valid: DataFrame, batch_id: Column | int | None = None) -> DataFrame:
    """Typed rows in the analytics-table shape, with the message coordinates."""
    bid = F.lit(batch_id) if isinstance(batch_id, int) or batch_id is None else batch_id
    return valid.select(
        *schemas.HOT_COLUMNS,
        utc_date(F.col("published")).alias("published_date"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        bid.cast("bigint").alias("batch_id"))


def typed_messages(messages: DataFrame, as_of, check_uuid: bool = True,
                   fill_ids: bool = False) -> DataFrame:
    """decode → parse → coerce (→ assign ids) → validate, one row per delivered row."""
    parsed = parse_articles(decode_envelope(messages))
    if fill_ids:
        parsed = assign_missing_ids(parsed).drop("assigned")
    return validate_articles(coerce_article_types(parsed), as_of, check_uuid)


def distinct_messages(df: DataFrame, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """One row per message: repeated deliveries share (partition, offset) and bytes."""
    return df.dropDuplicates([partition, offset])


def normalize_category(c: Column) -> Column:
    """One of the nine known categories: trimmed and lower-cased, blank→general, unknown→other."""
    v = F.lower(F.trim(c))
    return (F.when(c.isNull() | (v == ""), F.lit("general"))
            .when(v.isin(*KNOWN_CATEGORIES), v)
            .otherwise(F.lit("other")))


#: The analytics table has one folder a day for each known category, however senders spell it.
ANALYTICS_FOLDERS = {"category": normalize_category}


def url_host(url: Column) -> Column:
    """The host of a url as written: no scheme, user info, port, path, query or fragment."""
    return F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//)?(?:[^@/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)", 1)


def legacy_projection(articles: DataFrame) -> DataFrame:
    """The older article shape: content, a 200-character summary, source host, published_at."""
    return articles.select(
        "id", "title", F.col("description").alias("content"),
        F.substring("description", 1, 200).alias("summary"),
        F.when(F.col("url").isNotNull(), url_host(F.col("url"))).alias("source"),
        "author", "url", F.col("published").alias("published_at"), "category", "language", "tags")


def encode_articles_json(articles: DataFrame) -> DataFrame:
    """id and the eleven hot-table fields as JSON with explicit nulls and microsecond UTC times."""
    fields = [format_iso_micros(F.col(c)).alias(c) if c in ("published", "processing_timestamp")
              else F.col(c) for c in schemas.HOT_COLUMNS]
    return articles.select(
        "id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))
