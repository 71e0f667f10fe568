"""Scoring formulas for chart entries, genres and live deviations."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, as_column
from chartlens.functions.numbers import clip, round_for_comparison, round_to
from chartlens.settings import CHART_RANGES, ScoreWeights

# Input column for each term of the success score.
TERM_INPUTS = {
    "rank": "chart_rank",
    "streams": "streams",
    "danceability": "danceability",
    "energy": "energy",
    "followers": "artist_followers",
    "top10": "top10_dummy",
}

# Cap growth at 2x so that outliers cannot dominate market potential.
GROWTH_CAP = 200.0
# A share within this many percentage points of its historical baseline is considered stable.
STABLE_BAND = 2.0

BOOMING = "BOOMING"
DECLINING = "DECLINING"
STABLE = "STABLE"


class ScoreCeilings(NamedTuple):
    """A table's maximum stream and follower counts, at which each term gets its full weight."""

    streams: float | None
    followers: float | None


def _log_share(count_col: str, ceiling: float | None) -> Column:
    if ceiling is None or ceiling <= 0:
        return F.lit(0.0)
    return F.log1p(clip(count_col, 0)) / F.log1p(F.lit(ceiling))


def score_terms(weights: ScoreWeights, ceilings: ScoreCeilings) -> dict[str, Column]:
    """Return each term's weighted contribution to the success score. Null inputs contribute 0."""
    min_rank, max_rank = CHART_RANGES["chart_rank"]
    weighted_terms = {
        "rank": weights.rank
        * (max_rank - clip("chart_rank", min_rank, max_rank))
        / max_rank,
        "streams": weights.streams * _log_share("streams", ceilings.streams),
        "danceability": weights.danceability * clip("danceability", 0, 1),
        "energy": weights.energy * clip("energy", 0, 1),
        "followers": weights.followers
        * _log_share("artist_followers", ceilings.followers),
        "top10": weights.top10 * clip("top10_dummy", 0, 1),
    }
    return {
        term: F.coalesce(value, F.lit(0.0)) for term, value in weighted_terms.items()
    }


def market_potential(
    share: ColumnOrName, success_rate: ColumnOrName, growth: ColumnOrName
) -> Column:
    """Score a genre from 0 to 100: 40% market share, 30% success rate, 30% capped growth."""
    growth_percent = F.least(growth, F.lit(GROWTH_CAP)) / GROWTH_CAP * 100
    return round_to(
        0.4 * as_column(share) + 0.3 * as_column(success_rate) + 0.3 * growth_percent, 2
    )


def band_label(
    value: ColumnOrName, low: float, high: float, labels: tuple[str, ...]
) -> Column:
    """Label a value as below, within or above the inclusive range [``low``, ``high``]."""
    below, within, above = labels
    value = round_for_comparison(value)
    return F.when(value < low, below).when(value > high, above).otherwise(within)


def deviation_status(deviation: ColumnOrName, threshold: float = STABLE_BAND) -> Column:
    """Classify a genre's deviation from its historical share as booming, declining or stable."""
    return band_label(deviation, -threshold, threshold, (DECLINING, STABLE, BOOMING))
