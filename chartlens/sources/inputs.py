"""Read raw inputs from Parquet tables or CSV files with headers, using their declared schemas."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.runtime import files
from chartlens.runtime.scratch import collect_bounded, create_local_df
from chartlens.settings import GenreRule
from chartlens.sources import schemas
from chartlens.sources.csv_files import (
    MALFORMED_SCHEMA,
    CsvFiles,
    is_csv_path,
    add_record_numbers,
)
from chartlens.vocabulary import build_ordered_rules

log = logging.getLogger(__name__)

REQUIRED_CHART_COLUMNS = ("chart_date", "region", "url", "streams")


class RawInput(NamedTuple):
    """An input's rows, its malformed CSV records (too many fields), and a missing-column check."""

    rows: DataFrame
    malformed: DataFrame
    lacks: Callable[[str], bool]


def _load(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, Sequence[str]],
    required_columns: Sequence[str] = (),
    row_filter: Column | None = None,
) -> RawInput:
    """Load a Parquet or CSV input, resolving CSV columns by ``aliases`` first, then by name."""
    if not is_csv_path(spark, path):
        return RawInput(
            spark.read.schema(schema).parquet(path),
            create_local_df(spark, [], MALFORMED_SCHEMA),
            lambda name: name not in map(str.lower, spark.read.parquet(path).columns),
        )

    source, positions = CsvFiles(spark, path), {}
    for name in schema.names:
        if matches := [
            alias for alias in (*aliases.get(name, ()), name) if alias in source.header
        ]:
            positions[name] = source.header.index(matches[0])
        elif name in required_columns:
            raise ValueError(f"{path} has no column for {name}")

    def cast_fields(fields: list[Column]) -> dict[str, Column]:
        raw_columns = {name: fields[position] for name, position in positions.items()}
        return {
            f.name: raw_columns.get(f.name, F.lit(None)).try_cast(f.dataType)
            for f in schema
        }

    records = add_record_numbers(source.read(cast_fields, row_filter))
    is_well_formed = F.isnull("raw_record")
    malformed_df = records.filter(~is_well_formed).select("record_no", "raw_record")
    if malformed_count := malformed_df.count():
        log.warning(
            "%d records of %s have more fields than the header", malformed_count, path
        )
    valid_df = (
        records.filter(is_well_formed)
        .withColumn("row_id", F.col("record_no"))
        .select(*schema.names)
    )
    return RawInput(valid_df, malformed_df, lambda name: name not in positions)


def load_charts(
    spark: SparkSession, path: str, row_filter: Column | None = None
) -> RawInput:
    """Load the raw chart rows. Raise if the input is missing or a CSV lacks a required column.

    Rows that do not match ``row_filter`` may be returned as nulls, so only use them for counting.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No chart input at {path}")
    return _load(
        spark,
        path,
        schemas.CHART_ENTRIES,
        schemas.CHART_HEADERS,
        REQUIRED_CHART_COLUMNS,
        row_filter,
    )


def load_optional(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> RawInput:
    """Load an optional input. It is empty if ``path`` is unset or, with a warning, not found."""
    if path and files.exists(spark, path):
        return _load(spark, path, schema, aliases or {})
    if path:
        log.warning("Optional input %s is missing; going on without it", path)
    valid_df, malformed_df = (
        create_local_df(spark, [], df_schema)
        for df_schema in (schema, MALFORMED_SCHEMA)
    )
    return RawInput(valid_df, malformed_df, lambda name: False)


def load_track_database(spark: SparkSession, path: str | None) -> RawInput:
    return load_optional(spark, path, schemas.TRACK_DATABASE, schemas.TRACK_HEADERS)


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    return load_charts(spark, path).rows


def read_track_database(spark: SparkSession, path: str | None) -> DataFrame:
    return load_track_database(spark, path).rows


def read_track_features(spark: SparkSession, path: str | None) -> DataFrame:
    return load_optional(spark, path, schemas.TRACK_FEATURES).rows


def _collect_rules(rules_df: DataFrame) -> tuple[GenreRule, ...]:
    return tuple(
        sorted(GenreRule(*row) for row in collect_bounded(rules_df, "genre patterns"))
    )


def read_rules(spark: SparkSession, path: str) -> tuple[GenreRule, ...]:
    """Read genre rules from a table, or from a JSON pattern-to-label mapping in priority order."""
    if path.endswith(".json"):
        return build_ordered_rules(files.read_json(spark, path).items())
    return _collect_rules(spark.read.schema(schemas.GENRE_RULES).parquet(path))


def read_keywords(spark: SparkSession, path: str) -> tuple[GenreRule, ...]:
    """Read a keyword table and return one genre rule per keyword."""
    keywords_df = spark.read.schema(schemas.GENRE_KEYWORDS).parquet(path)
    return _collect_rules(
        keywords_df.select("priority", F.explode(F.array_compact("keywords")), "label")
    )


def read_market_codes(
    spark: SparkSession, path: str
) -> dict[str, dict[str, str | None]]:
    """Return each column of the market code table as a dictionary keyed by market."""
    rows = collect_bounded(
        spark.read.schema(schemas.MARKET_CODES).parquet(path), "markets"
    )
    return {
        name: {row.market: row[name] for row in rows}
        for name in schemas.MARKET_CODES.names
    }
