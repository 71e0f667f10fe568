"""Declared schemas of the input tables and the exported marts."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chartlens.settings import AUDIO_FEATURES

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_AUDIO_FIELDS = dict.fromkeys(AUDIO_FEATURES, DOUBLE)

# Accepted header aliases for each raw column. The first one present is used.
CHART_HEADERS = {
    "title": ("title",),
    "chart_rank": ("rank",),
    "chart_date": ("date",),
    "artist": ("artist",),
    "url": ("url",),
    "region": ("region",),
    "chart": ("chart",),
    "trend": ("trend",),
    "streams": ("streams",),
}
TRACK_HEADERS = {
    "uri": ("Uri", "uri", "url", "URL"),
    "country": ("Country", "country"),
    "title": ("Title", "title"),
    "artist": ("Artist", "artist"),
    "genre": ("Genre", "genre"),
    "danceability": ("danceability",),
    "energy": ("energy",),
    "acoustics": ("acousticness", "acoustics", "Acoustics"),
    "valence": ("valence",),
    "tempo": ("tempo",),
    "speechiness": ("speechiness",),
    "instrumentalness": ("instrumentalness",),
    "liveliness": ("liveness", "liveliness", "Liveliness"),
    "popularity": ("Popularity",),
    "artist_followers": ("Artist_followers",),
    "release_date": ("Release_date",),
    "top10_dummy": ("Top10_dummy",),
    "top50_dummy": ("Top50_dummy",),
}
# Audio features that have a different column name in the track database.
RAW_FEATURE_NAMES = {"acousticness": "acoustics", "liveness": "liveliness"}

CHART_ENTRIES = struct_of(
    row_id=LONG, **dict.fromkeys(CHART_HEADERS, TEXT), delivered_at=TIMESTAMP
)
TRACK_DATABASE = struct_of(row_id=LONG, **dict.fromkeys(TRACK_HEADERS, TEXT))
TRACK_FEATURES = struct_of(
    row_id=LONG,
    track_id=TEXT,
    track_name=TEXT,
    artists=TEXT,
    track_genre=TEXT,
    popularity=INT,
    **_AUDIO_FIELDS,
)
FEED_RESPONSES = struct_of(
    response_id=LONG,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    feed=TEXT,
    market=TEXT,
    requested=INT,
    http_status=INT,
    payload=TEXT,
)
CSV_UPLOADS = struct_of(file_id=LONG, file_name=TEXT, kind=TEXT, content=TEXT)
GENRE_RULES = struct_of(priority=LONG, pattern=TEXT, label=TEXT)
GENRE_KEYWORDS = struct_of(priority=LONG, label=TEXT, keywords=ArrayType(TEXT))
MARKET_CODES = struct_of(
    market=TEXT,
    region=TEXT,
    catalog_code=TEXT,
    listener_country=TEXT,
    display_name=TEXT,
)

CHARTS_CLEAN = struct_of(
    row_id=LONG,
    track_id=TEXT,
    chart_date=DATE,
    market=TEXT,
    year=INT,
    region=TEXT,
    chart_rank=DOUBLE,
    streams=DOUBLE,
    title=TEXT,
    artist=TEXT,
    url=TEXT,
    chart=TEXT,
    trend=TEXT,
)
CHARTS_ENRICHED = struct_of(
    **{field.name: field.dataType for field in CHARTS_CLEAN},
    **_AUDIO_FIELDS,
    popularity=DOUBLE,
    artist_followers=DOUBLE,
    release_date=TEXT,
    top10_dummy=DOUBLE,
    top50_dummy=TEXT,
    genre_harmonized=TEXT,
    success_score=DOUBLE,
)
GENRE_KPIS = struct_of(
    market=TEXT,
    year=INT,
    genre=TEXT,
    genre_harmonized=TEXT,
    streams_total=DOUBLE,
    market_share_percent=DOUBLE,
    index_growth=DOUBLE,
    shannon_diversity=DOUBLE,
    success_rate_percent=DOUBLE,
    market_potential_score=DOUBLE,
    growth_momentum_index=DOUBLE,
)
HIGH_POTENTIAL_TRACKS = struct_of(
    track_id=TEXT,
    market=TEXT,
    total_streams=DOUBLE,
    mean_rank=DOUBLE,
    track_name=TEXT,
    artist=TEXT,
    genre_harmonized=TEXT,
    year=INT,
    success_score=DOUBLE,
    danceability=DOUBLE,
    energy=DOUBLE,
    valence=DOUBLE,
)
MARKET_TRENDS = struct_of(
    year=INT, market=TEXT, total_streams=DOUBLE, market_share_percent=DOUBLE
)
