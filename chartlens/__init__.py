"""Music chart and market analytics on PySpark."""

from chartlens.runtime.scratch import release_scratch
from chartlens.runtime.session import build_session
from chartlens.settings import GenreRule, ScoreWeights, Settings

__all__ = ["GenreRule", "ScoreWeights", "Settings", "build_session", "release_scratch"]
