"""Default genre vocabulary, used when a job is given no rule or keyword table."""

from collections.abc import Iterable

from chartlens.settings import GenreRule

# Maps each style to its main genre. Earlier entries take priority when several match a style.
GENRE_BY_STYLE = {
    "pop": "Pop",
    "dance pop": "Pop",
    "electropop": "Pop",
    "indie pop": "Pop",
    "synth-pop": "Pop",
    "teen pop": "Pop",
    "k-pop": "Pop",
    "latin pop": "Pop",
    "hip hop": "Hip-Hop",
    "rap": "Hip-Hop",
    "trap": "Hip-Hop",
    "cloud rap": "Hip-Hop",
    "emo rap": "Hip-Hop",
    "gangster rap": "Hip-Hop",
    "german hip hop": "Hip-Hop",
    "dfw rap": "Hip-Hop",
    "deep german hip hop": "Hip-Hop",
    "edm": "Electronic",
    "electronic": "Electronic",
    "house": "Electronic",
    "techno": "Electronic",
    "dubstep": "Electronic",
    "trance": "Electronic",
    "deep house": "Electronic",
    "progressive house": "Electronic",
    "big room": "Electronic",
    "rock": "Rock",
    "alternative rock": "Rock",
    "indie rock": "Rock",
    "hard rock": "Rock",
    "punk rock": "Rock",
    "classic rock": "Rock",
    "r&b": "R&B",
    "r & b": "R&B",
    "soul": "R&B",
    "neo soul": "R&B",
    "latin": "Latin",
    "reggaeton": "Latin",
    "bachata": "Latin",
    "salsa": "Latin",
    "sertanejo": "Latin",
    "funk carioca": "Latin",
    "forro": "Latin",
    "country": "Country",
    "country pop": "Country",
    "bluegrass": "Country",
    "jazz": "Jazz",
    "bebop": "Jazz",
    "smooth jazz": "Jazz",
}

# Keywords in a track's name or artist that suggest a main genre. Earlier genres take priority.
KEYWORDS_BY_GENRE = {
    "Pop": ["pop", "love", "baby", "heart", "girl", "boy"],
    "Hip-Hop": ["rap", "hip hop", "feat", "ft.", "lil ", "young", "gang"],
    "Rock": ["rock", "band", "guitar", "wild", "fire"],
    "Electronic": [
        "house",
        "techno",
        "edm",
        "electro",
        "trance",
        "dubstep",
        "dnb",
        "drum",
        "bass",
        "rave",
        "club",
        "party",
        "electronic",
    ],
    "Latin": [
        "latin",
        "reggaeton",
        "salsa",
        "bachata",
        "fiesta",
        "corazón",
        "sertanejo",
    ],
    "R&B": ["r&b", "soul", "rhythm", "blues", "slow jam"],
    "Country": ["country", "cowboy", "truck", "whiskey"],
    "Jazz": ["jazz", "piano", "saxophone", "swing"],
}


def build_ordered_rules(
    labelled_patterns: Iterable[tuple[str, str]],
) -> tuple[GenreRule, ...]:
    """Build one rule per (pattern, label) pair, assigning priorities in input order."""
    numbered = enumerate(labelled_patterns, start=1)
    return tuple(
        GenreRule(priority, pattern, label) for priority, (pattern, label) in numbered
    )


DEFAULT_RULES = build_ordered_rules(GENRE_BY_STYLE.items())
DEFAULT_KEYWORDS = build_ordered_rules(
    (keyword, genre)
    for genre, keywords in KEYWORDS_BY_GENRE.items()
    for keyword in keywords
)
