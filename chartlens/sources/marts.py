"""Read and write the four exported marts as Parquet or as CSV with headers."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartlens.runtime import files
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import materialize, release_inputs
from chartlens.sources import schemas
from chartlens.sources.csv_files import (
    CsvFiles,
    is_csv_path,
    add_record_numbers,
    write_csv,
)
from chartlens.sources.publishing import OutputFolder, read_table, utc_now

MART_SCHEMAS = {
    "genre_kpis": schemas.GENRE_KPIS,
    "charts_enriched": schemas.CHARTS_ENRICHED,
    "high_potential_tracks": schemas.HIGH_POTENTIAL_TRACKS,
    "market_trends": schemas.MARKET_TRENDS,
}
OPTIONAL_MARTS = {"market_trends"}
# Partition columns that ``copy_marts`` uses for the marts that grow with the chart data.
PARTITION_COLUMNS = {
    "charts_enriched": ("market", "year"),
    "high_potential_tracks": ("market",),
}
# CSV exports with more entries than this (about 140 MB of text) are compressed.
MAX_PLAIN_ENTRIES = 500_000
# Gzip files are not splittable, so keep them small to allow parallel reads.
ENTRIES_PER_FILE = 100_000

# Patterns for the column names used by older exports. Names are compared in lower case.
LEGACY_COLUMN_PATTERNS = {
    "index_growth": r"index_growth_\d{4}_\d{4}",
    "chart_date": "date",
    "chart_rank": "rank",
    "mean_rank": "rank",
}


def _write_parquet(frame: DataFrame, path: str) -> None:
    """Write Parquet, partitioning ``charts_enriched`` by market and year for partition pruning."""
    should_partition = (
        frame.columns == schemas.CHARTS_ENRICHED.names and not frame.isEmpty()
    )
    frame.write.parquet(
        path, partitionBy=["market", "year"] if should_partition else None
    )


def _write_compact_csv(frame: DataFrame, path: str) -> None:
    """Write CSV, gzipping a large ``charts_enriched`` since every row repeats track metadata."""
    if (
        frame.columns == schemas.CHARTS_ENRICHED.names
        and frame.count() > MAX_PLAIN_ENTRIES
    ):
        write_csv(frame, path, compression="gzip", maxRecordsPerFile=ENTRIES_PER_FILE)
    else:
        write_csv(frame, path)


WRITERS = {"csv": _write_compact_csv, "plain-csv": write_csv, "parquet": _write_parquet}


def write_marts(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "csv",
    journal: Callable[[dict[str, str]], DataFrame] | None = None,
) -> dict[str, str]:
    """Publish the tables atomically, replacing the previous contents of ``folder``.

    Returns each table's completion time. If given, ``journal`` builds a log table from those
    times, which is published in the same commit.
    """
    spark = next(iter(tables.values())).sparkSession
    write = WRITERS[file_format]
    completion_times = {}

    def write_one(name: str, version_path: str) -> None:
        write(tables[name], f"{version_path}/{name}")
        completion_times[name] = utc_now()

    def write_all(version_path: str) -> None:
        run_concurrently(
            spark, *[partial(write_one, name, version_path) for name in tables]
        )
        if journal:
            write(journal(completion_times), f"{version_path}/journal")

    OutputFolder(spark, folder).replace(write_all)
    return completion_times


def _normalize_column_name(source_name: str, schema: StructType) -> str:
    for name, legacy_pattern in LEGACY_COLUMN_PATTERNS.items():
        if name in schema.names and re.fullmatch(legacy_pattern, source_name.lower()):
            return name
    return source_name.lower()


def _resolve_column_positions(
    path: str, source_columns: Sequence[str | None], schema: StructType
) -> dict[str, int]:
    names = [_normalize_column_name(name or "", schema) for name in source_columns]
    if missing := [name for name in schema.names if name not in names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return {name: names.index(name) for name in schema.names}


def _read_csv_mart(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    wanted: Column | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    source = CsvFiles(spark, path)
    positions = _resolve_column_positions(path, source.header, schema)

    def cast_fields(fields: list[Column]) -> dict[str, Column]:
        raw_columns = {name: fields[positions[name]] for name in columns}
        typed_columns = {
            name: raw.try_cast(schema[name].dataType)
            for name, raw in raw_columns.items()
        }
        cast_failures = [
            F.when(F.isnull(name) & raw.isNotNull(), name)
            for name, raw in raw_columns.items()
            if schema[name].dataType != schemas.TEXT
        ]
        return typed_columns | {
            "unreadable": F.coalesce(*cast_failures, F.lit(None).cast("string"))
        }

    records = source.read(cast_fields, wanted, partition_by)
    is_invalid = F.isnotnull("unreadable") | F.isnotnull("raw_record")
    if records.filter(is_invalid).count():
        first_invalid = (
            add_record_numbers(records).filter(is_invalid).orderBy("record_no").first()
        )
        reason = (
            f"a bad value for {first_invalid.unreadable}"
            if first_invalid.unreadable
            else "too many fields"
        )
        release_inputs(records)
        raise ValueError(f"Record {first_invalid.record_no} of {path} has {reason}")
    return records.select(*columns)


def read_mart(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one mart with exactly its declared columns, or the subset given in ``columns``.

    Raises if any declared column is missing, or if a value read does not match its declared type.
    """
    columns = columns or schema.names
    if is_csv_path(spark, path):
        return _read_csv_mart(spark, path, schema, columns)
    source_columns = spark.read.parquet(path).columns
    positions = _resolve_column_positions(path, source_columns, schema)
    read_schema = StructType(
        [StructField(source_columns[positions[n]], schema[n].dataType) for n in columns]
    )
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .select(*read_schema.names)
        .toDF(*columns)
    )


def _find_part_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    default_paths = [
        (name, f"{folder}/{name}{suffix}")
        for name in MART_SCHEMAS
        for suffix in ("", ".csv")
    ]
    candidates = OutputFolder(spark, folder).locations().items() or default_paths
    return {name: path for name, path in candidates if files.exists(spark, path)}


def resolve_mart_paths(
    spark: SparkSession, folder: str | None = None, **elsewhere: str
) -> dict[str, str]:
    """Resolve each mart's path from an override in ``elsewhere``, else the latest export to
    ``folder``, else the file in ``folder`` named after the mart.

    Missing optional marts are omitted; missing required marts raise ``FileNotFoundError``.
    """
    candidates = (_find_part_paths(spark, folder) if folder else {}) | elsewhere
    paths = {
        n: candidates[n]
        for n in MART_SCHEMAS
        if n in candidates and files.exists(spark, candidates[n])
    }
    if missing := sorted(MART_SCHEMAS.keys() - paths.keys() - OPTIONAL_MARTS):
        raise FileNotFoundError(
            f"{folder or 'The input'} lacks the marts {', '.join(missing)}"
        )
    return paths


def _load_concurrently(
    spark: SparkSession, names: Collection[str], load: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Load marts concurrently. If one fails, release the scratch tables of the others."""
    marts = {}

    def load_one(name: str) -> None:
        marts[name] = load(name)

    try:
        run_concurrently(spark, *[partial(load_one, name) for name in names])
    except Exception:
        release_inputs(*marts.values())
        raise
    return {name: marts[name] for name in names}


def read_marts(
    spark: SparkSession,
    folder: str | None = None,
    columns: Mapping[str, Sequence[str]] | None = None,
    **elsewhere: str,
) -> dict[str, DataFrame]:
    """Read the marts found by ``resolve_mart_paths``, optionally selecting ``columns`` per mart."""
    paths, columns = resolve_mart_paths(spark, folder, **elsewhere), columns or {}

    def read_one(name: str) -> DataFrame:
        return read_mart(spark, paths[name], MART_SCHEMAS[name], columns.get(name))

    return _load_concurrently(spark, paths, read_one)


def copy_marts(
    spark: SparkSession,
    paths: Mapping[str, str],
    columns: Mapping[str, Sequence[str]],
    markets: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Copy the marts, optionally filtered by market, to scratch tables that outlive the export.

    Each file is parsed once and written directly to a table partitioned by ``PARTITION_COLUMNS``.
    Call ``release_inputs`` to free the copies.
    """
    market_filter = (
        F.lit(True) if markets is None else F.col("market").isin(list(markets))
    )

    def copy_one(name: str) -> DataFrame:
        path = paths[name]
        schema = MART_SCHEMAS[name]
        partition_by = PARTITION_COLUMNS.get(name, ())
        selected_columns = columns.get(name, schema.names)
        if is_csv_path(spark, path):
            return _read_csv_mart(
                spark, path, schema, selected_columns, market_filter, partition_by
            ).filter(market_filter)
        mart_df = read_mart(spark, path, schema, selected_columns).filter(market_filter)
        return materialize(mart_df, name, partition_by).select(*selected_columns)

    return _load_concurrently(spark, paths, copy_one)


def read_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Read only the KPI table, from an export, a stored table, or CSV or Parquet files."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no genre_kpis table at {path}")
    part_paths = {} if files.is_file(spark, path) else _find_part_paths(spark, path)
    if part_paths.keys() & MART_SCHEMAS.keys():
        if "genre_kpis" not in part_paths:
            raise FileNotFoundError(f"{path} lacks the mart genre_kpis")
        path = part_paths["genre_kpis"]
    elif part_paths:
        return read_table(spark, path).select(*schemas.GENRE_KPIS.names)
    return read_mart(spark, path, schemas.GENRE_KPIS)
