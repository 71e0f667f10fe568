"""Access to the input tables in a directory and the derived tables most queries build on."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlens.operators import kpis
from chartlens.operators.cleaning import clean_charts
from chartlens.operators.enrichment import (
    AUDIO_COLUMNS,
    TRACK_COLUMNS,
    enrich_audio,
    enrich_charts,
    enrich_genre,
)
from chartlens.operators.tracks import build_audio_dimension, build_track_dimension
from chartlens.plans.etl import EtlPaths
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import materialize, release_inputs, scratch_path
from chartlens.settings import DEFAULTS, GenreRule
from chartlens.sources import inputs, schemas
from chartlens.sources.marts import read_kpis
from chartlens.sources.publishing import write_table
from chartlens.streaming.runner import read_file_stream


class Tables:
    """Per-query access to a directory of Parquet tables. No state is shared between queries."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        kpi_path: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._output_dir = output_dir
        self._kpi_path = kpi_path

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def stream(self, table: str, schema: StructType) -> DataFrame:
        return read_file_stream(self.spark, self.path(table), schema)

    @cached_property
    def output_dir(self) -> str:
        return self._output_dir or scratch_path(self.spark, "output")

    def output(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result table to the output directory and return the stored table."""
        return write_table(df, self.output(name))

    @property
    def etl_paths(self) -> EtlPaths:
        metadata_paths = self.path("track_database"), self.path("track_features")
        return EtlPaths(
            self.path("chart_entries"), self.output("marts"), *metadata_paths
        )

    @cached_property
    def lines(self) -> DataFrame:
        return inputs.read_charts(self.spark, self.path("chart_entries"))

    @cached_property
    def database(self) -> DataFrame:
        return inputs.read_track_database(self.spark, self.path("track_database"))

    @cached_property
    def features(self) -> DataFrame:
        return inputs.read_track_features(self.spark, self.path("track_features"))

    @cached_property
    def responses(self) -> DataFrame:
        return self.spark.read.schema(schemas.FEED_RESPONSES).parquet(
            self.path("feed_responses")
        )

    @cached_property
    def uploads(self) -> DataFrame:
        return inputs.load_optional(
            self.spark, self.path("csv_uploads"), schemas.CSV_UPLOADS
        ).rows

    @cached_property
    def rules(self) -> tuple[GenreRule, ...]:
        return inputs.read_rules(self.spark, self.path("genre_rules"))

    @cached_property
    def keywords(self) -> tuple[GenreRule, ...]:
        return inputs.read_keywords(self.spark, self.path("genre_keywords"))

    @cached_property
    def market_codes(self) -> dict[str, dict[str, str | None]]:
        return inputs.read_market_codes(self.spark, self.path("market_codes"))

    @cached_property
    def tracks(self) -> DataFrame:
        return build_track_dimension(self.database, self.rules)

    def clean(self, *text_columns: str) -> DataFrame:
        """Return cleaned chart entries, omitting any text column not in ``text_columns``."""
        return clean_charts(self.lines, text=text_columns)

    def stored_tracks(self, columns: Sequence[str] = TRACK_COLUMNS) -> DataFrame:
        """Materialize the given track columns for a query that reads them repeatedly."""
        tracks = (
            self.tracks
            if "genre_harmonized" in columns
            else build_audio_dimension(self.database)
        )
        return materialize(tracks.select("track_id", *columns), "tracks")

    def clean_and_tracks(
        self, *text_columns: str, columns: Sequence[str] = TRACK_COLUMNS
    ) -> list[DataFrame]:
        """Run ``clean`` and ``stored_tracks`` concurrently and return both results."""
        return run_concurrently(
            self.spark,
            lambda: self.clean(*text_columns),
            lambda: self.stored_tracks(columns),
        )

    def with_audio(self) -> DataFrame:
        """Return cleaned entries with audio features, for queries that need no genre or score."""
        return enrich_audio(*self.clean_and_tracks(columns=AUDIO_COLUMNS))

    def with_genres(self, *text_columns: str) -> DataFrame:
        """Return cleaned entries with their genre, for queries that need no score."""
        return enrich_genre(
            *self.clean_and_tracks(*text_columns, columns=["genre_harmonized"])
        )

    def enriched(self, *text_columns: str) -> DataFrame:
        return enrich_charts(*self.clean_and_tracks(*text_columns))

    def scouting_list(self, *text_columns: str) -> DataFrame:
        entries, tracks = self.clean_and_tracks(*text_columns)
        return kpis.high_potential_tracks(
            enrich_charts(entries, tracks), years_of=entries
        )

    def volume_kpis(self) -> DataFrame:
        """Return the KPI rows without the columns that depend on the success score."""
        return kpis.volume_kpis(
            kpis.aggregate_genre_totals(self.with_genres()), DEFAULTS.first_year
        )

    @cached_property
    def kpi_path(self) -> str:
        """Path to the KPI table, which is built on first access if the caller supplied none."""
        if not self._kpi_path:
            enriched = self.enriched()
            self.store(kpis.genre_kpis(enriched), "genre_kpis")
            release_inputs(enriched)
        return self._kpi_path or self.output("genre_kpis")

    def stored_kpis(self) -> DataFrame:
        return read_kpis(self.spark, self.kpi_path)
