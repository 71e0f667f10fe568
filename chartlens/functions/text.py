"""String expressions for IDs, names and display labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, as_column, map_codes

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Captures the track ID in a URL.
TRACK_ID_PATTERN = r"track/([A-Za-z0-9]+)"

# Replacements that convert Spark's form encoding to URL path encoding.
FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def trim_space(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace, including the tabs and non-breaking spaces that ``trim`` keeps."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim a string for matching."""
    return trim_space(F.lower(text))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_track_id(url: ColumnOrName) -> Column:
    """Extract the track ID from a URL, returning null if there is none."""
    return empty_to_null(F.regexp_extract(url, TRACK_ID_PATTERN, 1))


def region_to_market(region: ColumnOrName, markets: Mapping[str, str]) -> Column:
    """Map a region name to its market code, ignoring surrounding whitespace; null if unknown."""
    region = as_column(region)
    # Try exact matches first: trimming costs several times more, and few names need it.
    exact_matches = [F.when(region == name, code) for name, code in markets.items()]
    return F.coalesce(*exact_matches, map_codes(trim_space(region), markets))


def lead_artist(artists: ColumnOrName) -> Column:
    """Return the first name in a comma-separated artist list, or null if it is blank."""
    return empty_to_null(trim_space(F.substring_index(artists, ",", 1)))


def split_artists(artists: ColumnOrName) -> Column:
    """Split a comma-separated artist list into distinct, non-empty names."""
    names = F.transform(F.split(artists, ","), trim_space)
    return F.array_distinct(F.array_remove(names, ""))


def truncate_label(text: ColumnOrName, max_length: int) -> Column:
    """Truncate a label to ``max_length`` characters, appending an ellipsis if it was longer."""
    text = as_column(text)
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode a URL path, leaving only ASCII letters, digits and ``_.-~/`` unescaped."""
    encoded = F.url_encode(text)
    for form_encoded, path_encoded in FORM_TO_PATH_ENCODING.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded
