"""Parse tracks from the raw JSON responses of the catalogue and listener feeds.

Every payload is parsed in the same three steps, regardless of size:

1. Validate that it is exactly one JSON object. Field types do not affect this check.
2. Extract the track array, keeping each item as a JSON string.
3. Parse each item separately, so a type mismatch affects only that field.

Missing, truncated or unexpectedly structured payloads yield no tracks and never raise. The same
applies to payloads with an item nested more than 1,000 levels deep, which Spark cannot serialize
back to a string. For duplicate keys, the last value of the expected type is used.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import evaluate_once
from chartlens.functions.text import null_to_empty
from chartlens.runtime.concurrency import ensure_min_partitions
from chartlens.settings import LISTENER_WEIGHT

CATALOG, LISTENER = "catalog", "listener"
HTTP_OK, HTTP_RATE_LIMITED = 200, 429
# Placeholder for catalogue tracks with no name.
UNNAMED_TRACK = "Unbekannt"

# A string field accepts a value of any type as JSON text. All arrays are declared as string arrays
# because Spark's parser loses its position in the payload when an element has the wrong type.
CATALOG_PAYLOAD_SCHEMA = "tracks struct<items array<string>>"
CATALOG_ITEM_SCHEMA = """name string, popularity int, artists array<string>,
    album struct<images array<string>>"""
LISTENER_PAYLOAD_SCHEMA = "tracks struct<track array<string>>"
LISTENER_ENTRY_SCHEMA = "name string, artist string, playcount string"
LISTENER_ARTIST_SCHEMA = "artist struct<name string>"
# Matches the start of a JSON object, array, number or boolean.
NON_STRING_JSON_PATTERN = r"^(?:[{\[0-9-]|true|false)"

# Accept only standard JSON, and lift the parser's size limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_SENTINEL_KEY = f"key{uuid.uuid4().hex}"

RESPONSE_COLUMNS = ("response_id", "fetched_at", "feed", "market", "requested")
_TRACK_COLUMNS = (
    "response_id",
    "item_no",
    "fetched_at",
    "market",
    "requested",
    "track_name",
)


def _read(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct, with nulls for missing or mistyped fields."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def _is_single_json_object(payload: Column, without: str | None = None) -> Column:
    """Check that a payload is exactly one valid JSON object and lacks the key ``without``.

    Spark's parser ignores trailing content, so the payload is wrapped in an array followed by a
    sentinel. The sentinel parses as the second element only if there is no trailing content.
    """
    key = _SENTINEL_KEY
    wrapped_payload = F.concat(
        F.lit(f'{{"{key}":['), payload, F.lit(f',{{"{key}":true}}]}}')
    )
    # Only the variant type distinguishes an explicit JSON null from a missing key.
    fields = f"{key} boolean, {without} variant" if without else f"{key} boolean"

    def is_valid(parsed: Column) -> Column:
        is_well_formed = parsed["corrupt"].isNull() & F.get(parsed[key], 1)[key]
        return (
            is_well_formed & F.get(parsed[key], 0)[without].isNull()
            if without
            else is_well_formed
        )

    return evaluate_once(
        _read(wrapped_payload, f"{key} array<struct<{fields}>>, corrupt string"),
        is_valid,
    )


def _build_track_struct(name: Column, artist: Column, **feed_fields: Column) -> Column:
    """Build the track struct shared by both feeds, with nulls for omitted ``feed_fields``."""
    field_types = {"popularity": "int", "image_url": "string", "playcount": "long"}
    optional_columns = [
        feed_fields.get(field, F.lit(None)).cast(dtype).alias(field)
        for field, dtype in field_types.items()
    ]
    return F.struct(name.alias("track_name"), artist.alias("artist"), *optional_columns)


def _parse_catalog_track(text: Column) -> Column:
    def build_track(item: Column) -> Column:
        artists = F.transform(
            item["artists"], lambda artist: _read(artist, "name string")["name"]
        )
        return _build_track_struct(
            F.coalesce(item["name"], F.lit(UNNAMED_TRACK)),
            F.concat_ws(", ", artists),
            popularity=F.coalesce(item["popularity"], F.lit(0)),
            image_url=_read(F.get(item["album"]["images"], 0), "url string")["url"],
        )

    return evaluate_once(_read(text, CATALOG_ITEM_SCHEMA), build_track)


def _parse_listener_track(text: Column) -> Column:
    def is_json_string(entry: Column, field: str) -> Column:
        """Check that a field is a JSON string, reparsing only if it could be another type."""
        json_type = F.schema_of_variant(_read(text, f"{field} variant")[field])
        return ~entry[field].rlike(NON_STRING_JSON_PATTERN) | (json_type == "STRING")

    def build_track(entry: Column) -> Column:
        artist = entry["artist"]
        raw_playcount = entry["playcount"]
        artist_name = F.coalesce(
            F.when(
                artist.startswith("{"),
                _read(text, LISTENER_ARTIST_SCHEMA)["artist"]["name"],
            ),
            F.when(is_json_string(entry, "artist"), artist),
        )
        is_count = raw_playcount.rlike(r"^[0-9]+\z") | ~is_json_string(
            entry, "playcount"
        )
        playcount = F.when(raw_playcount.isNull(), 0).when(
            is_count, raw_playcount.try_cast("long")
        )
        return _build_track_struct(
            null_to_empty(entry["name"]),
            null_to_empty(artist_name),
            playcount=playcount,
        )

    return evaluate_once(_read(text, LISTENER_ENTRY_SCHEMA), build_track)


def parse_response_tracks() -> Column:
    """Parse the tracks in a response from either feed; null or empty for unusable responses.

    An item that is not a JSON object is treated as a track with no fields.
    """
    feed, payload = F.col("feed"), F.col("payload")
    items = _read(payload, CATALOG_PAYLOAD_SCHEMA)["tracks"]["items"]
    items = F.slice(items, 1, F.greatest("requested", F.lit(0)))
    entries = _read(payload, LISTENER_PAYLOAD_SCHEMA)["tracks"]["track"]
    tracks = F.when(
        (feed == CATALOG) & _is_single_json_object(payload),
        F.transform(items, _parse_catalog_track),
    ).when(
        (feed == LISTENER) & _is_single_json_object(payload, without="error"),
        F.transform(entries, _parse_listener_track),
    )
    return F.when(F.col("http_status") == HTTP_OK, tracks)


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Return responses with non-empty ``tracks``, including duplicates. Supports streaming."""
    # A filter on the parsed column would be pushed down and cause the payload to be parsed twice.
    non_empty_tracks = F.filter(
        F.array(parse_response_tracks()), lambda tracks: F.size(tracks) > 0
    )
    ok_responses = ensure_min_partitions(
        responses.filter(F.col("http_status") == HTTP_OK)
    )
    return ok_responses.select(
        *RESPONSE_COLUMNS, F.explode(non_empty_tracks).alias("tracks")
    )


def explode_tracks(parsed_responses: DataFrame) -> DataFrame:
    """Explode ``tracks`` into one row per track, with its fields and a 1-based ``item_no``."""
    other_columns = [name for name in parsed_responses.columns if name != "tracks"]
    items = parsed_responses.select(
        *other_columns, F.posexplode("tracks").alias("position", "track")
    )
    return items.select(
        *other_columns, (F.col("position") + 1).alias("item_no"), "track.*"
    )


def _explode_distinct_responses(responses: DataFrame) -> DataFrame:
    return explode_tracks(
        parse_valid_responses(responses).dropDuplicates(["response_id"])
    )


def parse_catalog_feed(responses: DataFrame) -> DataFrame:
    """Return one row per track in each distinct catalogue response, up to the requested count."""
    tracks = _explode_distinct_responses(responses.filter(F.col("feed") == CATALOG))
    return tracks.select(*_TRACK_COLUMNS, "artist", "popularity", "image_url")


def parse_listener_feed(
    responses: DataFrame, weight: float = LISTENER_WEIGHT
) -> DataFrame:
    """Return one weighted row per track in each distinct listener response."""
    tracks = _explode_distinct_responses(responses.filter(F.col("feed") == LISTENER))
    return tracks.select(
        *_TRACK_COLUMNS, "artist", "playcount", F.lit(weight).alias("weight")
    )


def extract_track_mentions(responses: DataFrame) -> DataFrame:
    """Return the name and artist of every track in each distinct response from either feed."""
    return _explode_distinct_responses(responses).select("track_name", "artist")
