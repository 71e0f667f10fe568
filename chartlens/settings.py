"""Settings for analysis scope and success scoring."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

OTHER = "Other"
ALL = "ALL"

# Chart regions analysed by default and their market codes, in display order.
DEFAULT_MARKETS = {"Germany": "DE", "United Kingdom": "UK", "Brazil": "BR"}

# An entry with at least this success score counts as a success.
SUCCESS_CUTOFF = 65.0
# Minimum stream count for a track to be shortlisted.
MIN_STREAMS = 1000.0
# Listener charts reflect real plays, so their tracks are weighted above catalogue feed tracks.
LISTENER_WEIGHT = 1.2
# Base URL for the track search links in leaderboards.
SEARCH_URL = "https://play.tunes.example/search/"

# Valid range of each numeric input; None means unbounded.
AUDIO_RANGES = {
    "danceability": (0, 1),
    "energy": (0, 1),
    "acousticness": (0, 1),
    "valence": (0, 1),
    "tempo": (30, 250),
    "speechiness": (0, 1),
    "instrumentalness": (0, 1),
    "liveness": (0, 1),
}
METADATA_RANGES = {
    "popularity": (0, 100),
    "artist_followers": (0, None),
    "top10_dummy": (0, 1),
}
CHART_RANGES = {"chart_rank": (1, 200), "streams": (0, None)}

AUDIO_FEATURES = tuple(AUDIO_RANGES)


class GenreRule(NamedTuple):
    """Maps a literal pattern to a main genre. Lower priority values take precedence."""

    priority: int
    pattern: str
    label: str


@dataclass(frozen=True)
class ScoreWeights:
    """Maximum points that each component contributes to the success score."""

    rank: float = 25.0
    streams: float = 15.0
    danceability: float = 15.0
    energy: float = 15.0
    followers: float = 20.0
    top10: float = 10.0


@dataclass(frozen=True)
class Settings:
    """Scope and thresholds of an analysis. Growth is measured against ``first_year``."""

    markets: Mapping[str, str] = field(default_factory=DEFAULT_MARKETS.copy)
    first_year: int = 2017
    last_year: int = 2021
    weights: ScoreWeights = ScoreWeights()
    success_cutoff: float = SUCCESS_CUTOFF
    recent_years: int = 2
    min_streams: float = MIN_STREAMS
    listener_weight: float = LISTENER_WEIGHT
    search_url: str = SEARCH_URL

    def __post_init__(self) -> None:
        if not 1 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"Not a range of years: {self.first_year} to {self.last_year}"
            )

    @property
    def market_codes(self) -> tuple[str, ...]:
        """The distinct market codes, in display order."""
        return tuple(dict.fromkeys(self.markets.values()))

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @classmethod
    def from_dict(cls, values: Mapping) -> "Settings":
        """Create settings from parsed JSON, using defaults for missing keys."""
        return cls(**{**values, "weights": ScoreWeights(**values.get("weights", {}))})


DEFAULTS = Settings()
