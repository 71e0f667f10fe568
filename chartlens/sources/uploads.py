"""Parse uploaded CSV files, stored one file per row, each with its own header.

Spark's CSV reader applies one header to all files, so records are split here with regular
expressions instead.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.csv_fields import (
    RECORD_PATTERN,
    field_text,
    parse_fields,
    split_fields,
)
from chartlens.runtime.concurrency import ensure_min_partitions
from chartlens.sources.schemas import CHART_HEADERS, TRACK_HEADERS

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _content_without_bom() -> Column:
    content = F.col("content")
    without_bom = F.substr(content, F.lit(2))
    return F.when(content.startswith(BYTE_ORDER_MARK), without_bom).otherwise(content)


def _parse_header() -> Column:
    return parse_fields(F.regexp_extract(_content_without_bom(), RECORD_PATTERN, 0))


def split_records(
    uploads: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode uploads into one row per record, resolving ``aliases`` against each file's header.

    Missing columns and empty fields are null. A record with more fields than its header is flagged
    ``malformed`` and keeps only its ``raw_record``, since its fields cannot be mapped to columns.
    """
    header = F.col("header")
    fields = F.col("fields")
    is_malformed = F.col("malformed")
    positions = [
        F.coalesce(
            *[F.nullifzero(F.array_position(header, name)) for name in names]
        ).cast("int")
        for names in aliases.values()
    ]
    with_header_df = ensure_min_partitions(uploads).withColumn(
        "header", _parse_header()
    )
    files_df = with_header_df.select(
        "file_id",
        F.size(header).alias("width"),
        F.array(*positions).alias("positions"),
        _content_without_bom().alias("text"),
    )
    records = F.posexplode(F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0))
    value_columns = [
        F.when(
            ~is_malformed, F.try_element_at(fields, F.get("positions", index))
        ).alias(column)
        for index, column in enumerate(aliases)
    ]
    raw_record = F.when(is_malformed, F.col("record")).alias("raw_record")
    return (
        files_df.select(
            "file_id", "width", "positions", records.alias("record_no", "record")
        )
        .filter(F.col("record_no") > 0)
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("malformed", F.size(fields) > F.col("width"))
        .select(
            "file_id",
            F.col("record_no").cast("long"),
            *value_columns,
            is_malformed,
            raw_record
        )
        .withColumns({column: field_text(F.col(column)) for column in aliases})
    )


def parse_chart_records(uploads: DataFrame) -> DataFrame:
    """Parse the records of all chart files, leaving the values as strings."""
    return split_records(uploads.filter(F.col("kind") == "charts"), CHART_HEADERS)


def parse_track_records(uploads: DataFrame) -> DataFrame:
    """Parse all track files into the track database columns, dropping malformed records."""
    track_files = uploads.filter(F.col("kind") == "tracks")
    has_uri = F.arrays_overlap(
        F.array_compact(_parse_header()), F.lit(list(TRACK_HEADERS["uri"]))
    )
    missing_uri_count, example_file = (
        track_files.filter(~has_uri).agg(F.count("*"), F.min("file_name")).first()
    )
    if missing_uri_count:
        log.warning(
            "%d track files have no id column, among them %r",
            missing_uri_count,
            example_file,
        )
    records = split_records(track_files, TRACK_HEADERS)
    return records.filter(~F.col("malformed")).drop("malformed", "raw_record")
