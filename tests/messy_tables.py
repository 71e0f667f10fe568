"""Generate small input tables dominated by edge cases. All text is synthetic, and much
of it is intentionally malformed."""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from chartlens.settings import AUDIO_FEATURES
from chartlens.sources.schemas import MARKET_CODES, RAW_FEATURE_NAMES
from tests.support import make_chart_entry, link, make_response, write_tables

NBSP = "\xa0"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

TRACK_IDS = [f"{first}{n}" for first in "0Aabz" for n in range(12)]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "12,345",
    "0x10",
    "\t7",
    "5\n",
    "٣",
    ".",
    "1e",
]
INVALID_DATES = [
    None,
    "",
    "2019-02-30",
    "2019-2-3",
    "2019-02-03 ",
    "2019-02-03T0",
    "0000-01-01",
    "2019",
]
DAYS = [
    f"{y}-{day}"
    for y in range(2016, 2023)
    for day in ("01-01", "01-02", "12-25", "12-31")
]
REGIONS = 4 * ["Germany", "United Kingdom", "Brazil"] + [
    f"{NBSP}Germany\t",
    f"Brazil{WIDE_SPACE}",
    "germany",
    "East Germany",
    "Japan",
    "France",
    "",
    None,
]
TITLES = [
    None,
    "",
    " ",
    "NA",
    " na ",
    "Sugar",
    " SUGAR ",
    "Grape",
    "İz",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "#first",
    "é 🎧" * 20,
    "50% + ~*/_",
    '"',
    "x" * 5000,
]
ARTISTS = [
    None,
    "",
    ",",
    "Ana",
    "ana",
    f"Ana{NBSP}, Bo",
    "Bo, Cy, Bo",
    ", Cy",
    "Cy,Dee",
    "Dee, Él",
    "MC Fo",
    "Él, 夜",
    "夜, 🎧, ｚ",
    "Gus",
    "A very long name of a whole orchestra",
]
STYLES = [
    None,
    "",
    "pop",
    f" POP{NBSP}",
    "country pop",
    "modern country pop",
    "rap rock",
    "MARÉ",
    "mare",
    "c++",
    "a.b",
    "axb",
    "drone",
    "Drone\t",
]
RULES = [
    ("pop", "Pop"),
    ("rap", "Hip-Hop"),
    ("rock", "Rock"),
    ("country", "Country"),
    ("country pop", "Country"),
    ("maré", "Latin"),
    ("c++", "Electronic"),
    ("a.b", "Jazz"),
    ("it's \\unused", "R&B"),
]
DRAFT_RULES = [
    ("country", "Country"),
    ("rock", "Rock"),
    ("pop", "Pop"),
    ("drone", "Folk"),
]
KEYWORDS = [
    ("Pop", ["sugar"]),
    ("Hip-Hop", ["mc ", "rap"]),
    ("Soul", ["ana", "a,b"]),
    ("Rock", []),
]
MARKETS = [
    ("DE", "Germany", "DE", "germany", "Deutschland"),
    ("UK", "United Kingdom", "GB", "united kingdom", None),
    ("JP", "Japan", None, "japan", None),
    ("IT", "Italy", None, "italy", None),
]


def _random_numeric_string(
    rng: Random, low: float, high: float, decimals: int = 0
) -> str | None:
    value = round(rng.uniform(low, high), decimals)
    if rng.random() < 0.05:
        return rng.choice(INVALID_NUMBERS)
    return rng.choice(["{}", "{}", " {} ", "{:+}", "{:E}"]).format(value)


def _generate_chart_entries(rng: Random):
    for row_id in rng.sample(range(-50, 9000), 2500):
        day = rng.choice(DAYS)
        delay_hours = rng.choice([24, 47.99, 48, 9000, 30_000])
        track_id = rng.choice(["a0", None, *rng.choices(TRACK_IDS[:50], k=6)])
        # Most rows for a track share the same title and artist. Some tracks never chart in Brazil.
        name_rng = Random(track_id) if track_id and rng.random() < 0.98 else rng
        regions = [
            r for r in REGIONS if "Brazil" not in str(r) or str(track_id)[0] != "b"
        ]
        yield make_chart_entry(
            row_id,
            track_id,
            day if rng.random() < 0.93 else rng.choice(INVALID_DATES),
            rng.choice(regions),
            rng.choice([None, "0", *[_random_numeric_string(rng, -100, 3000)] * 6]),
            chart_rank=_random_numeric_string(rng, -40, 220),
            title=name_rng.choice(TITLES),
            artist=name_rng.choice(ARTISTS),
            chart=rng.choice(["top200", "viral50", None]),
            delivered_at=datetime.fromisoformat(f"{day}T00:00Z")
            + timedelta(hours=delay_hours),
        )


def _generate_track_records(rng: Random):
    for row_id in rng.sample(range(1000), 150):
        yield {
            **{
                RAW_FEATURE_NAMES.get(f, f): _random_numeric_string(rng, -0.1, 1.3, 3)
                for f in AUDIO_FEATURES
            },
            "row_id": row_id,
            "uri": link(rng.choice([None, *TRACK_IDS[6:]])) + rng.choice(["", "?si=1"]),
            "title": rng.choice(TITLES),
            "artist": rng.choice(ARTISTS),
            "genre": rng.choice(STYLES),
            "tempo": _random_numeric_string(rng, 0, 300, 1),
            "popularity": _random_numeric_string(rng, -10, 500),
            "artist_followers": _random_numeric_string(rng, -1e5, 1e6),
            "top10_dummy": _random_numeric_string(rng, -1, 2),
            "top50_dummy": rng.choice(["1", "yes", None]),
            "release_date": rng.choice(["2017", " 2019-01-01", None]),
        }


def _generate_track_features(rng: Random):
    values = [None, float("nan"), float("inf"), -1.0, 0.0, 0.5, 1.0, 120.0]
    for row_id in rng.sample(range(1000), 70):
        yield {
            **{name: rng.choice(values) for name in AUDIO_FEATURES},
            "row_id": row_id,
            "track_id": rng.choice([None, *TRACK_IDS]),
            "track_genre": rng.choice(STYLES),
        }


def _random_payload(rng: Random, feed: str) -> str | None:
    def random_fields(**choices) -> dict:
        return {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.9
        }

    def make_catalog_item() -> dict:
        artists = [random_fields(name=ARTISTS) for _ in range(rng.randrange(3))]
        images = [[], None, [{"url": "u1"}, {"url": "u2"}], [{}, {"url": "u2"}]]
        return random_fields(
            name=TITLES[:-1],
            popularity=[10, 50, 50, 90, -3, None, "70", 7.5, True],
            artists=[artists, artists, None, "nobody"],
            album=[random_fields(images=images), None, 3],
        )

    def make_listener_entry() -> dict:
        return random_fields(
            name=TITLES[:-1],
            artist=[
                rng.choice(ARTISTS),
                random_fields(name=ARTISTS),
                '{"name": "text"}',
            ],
            playcount=[
                "12",
                "007",
                5,
                -5,
                2**40,
                2**63,
                str(2**63),
                "-1",
                " 1",
                "",
                1.5,
                None,
                [],
            ],
        )

    num_tracks = rng.choice([0, 1, 4, 9, 13])
    key, make_track = (
        ("items", make_catalog_item)
        if feed == "catalog"
        else ("track", make_listener_entry)
    )
    body = {"tracks": {key: [make_track() for _ in range(num_tracks)]}}
    text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    invalid_payloads = [
        None,
        "",
        "null",
        "<html>",
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        f"{text},{text}",
        json.dumps({**body, "error": None}),
        json.dumps({"error": 6, **body}),
        json.dumps({"tracks": {key: make_track()}}),
        json.dumps({"tracks": []}),
    ]
    return f" {text}\n" if rng.random() < 0.7 else rng.choice(invalid_payloads)


def _generate_responses(rng: Random):
    for response_id in rng.sample(range(5000), 500):
        feed = rng.choice(["catalog", "listener"])
        response = make_response(
            response_id,
            feed,
            _random_payload(rng, feed),
            minute=rng.randrange(-12, 12) * 5 + rng.choice([0, 0, -1e-6]),
            market=rng.choice(["DE", "DE", "UK", "BR", "JP", "XX"]),
            requested=rng.choice([10, 10, 10, 7, 7, 12, 1, 0]),
            status=rng.choice([200] * 14 + [None, 401, 429, 500, 599, 600]),
        )
        yield from [response] * rng.choice([1, 1, 1, 3])


def _generate_uploads(rng: Random):
    headers = {
        "charts": "title rank date artist url region chart trend streams Title list title".split(),
        "tracks": "Uri uri url URL Genre genre acousticness acoustics Acoustics liveness "
        "Liveliness tempo Tempo energy".split(),
    }
    values = [
        *TITLES,
        *INVALID_NUMBERS,
        link("a1"),
        link("B2"),
        "0.5",
        "-1",
        "300",
        '""',
        "a\n\nb",
    ]
    for file_id in range(40):
        kind = rng.choice(list(headers))
        header = rng.sample(headers[kind], 6)
        newline = rng.choice(["\n", "\r\n"])
        records = [header]
        for _ in range(rng.randrange(8)):
            records.append(rng.choices(values, k=rng.choice([0, 1, 5, 6, 6, 6, 7])))
        csv_rows = []
        for record in records:
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(record)
            csv_rows.append(buffer.getvalue().removesuffix("\r\n"))
        prefix = rng.choice(["", BOM, newline])
        suffix = rng.choice(["", newline, newline * 2])
        content = prefix + newline.join(csv_rows) + suffix if file_id else ""
        yield {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "kind": kind,
            "content": content,
        }


def _rule_rows(rules) -> list[dict]:
    records = [
        {"priority": 7 * n - 9, "pattern": p, "label": g}
        for n, (p, g) in enumerate(rules)
    ]
    return records[::-1]


def _build_lookup_tables() -> dict[str, list[dict]]:
    return {
        "genre_rules": _rule_rows(RULES),
        "genre_rule_drafts": _rule_rows(DRAFT_RULES),
        "genre_keywords": [
            {"priority": n, "label": label, "keywords": words}
            for n, (label, words) in enumerate(KEYWORDS)
        ],
        "market_codes": [dict(zip(MARKET_CODES.names, market)) for market in MARKETS],
    }


def write_messy_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    return write_tables(
        output_dir,
        chart_entries=_generate_chart_entries(rng),
        track_database=_generate_track_records(rng),
        track_features=_generate_track_features(rng),
        feed_responses=_generate_responses(rng),
        csv_uploads=_generate_uploads(rng),
        **_build_lookup_tables(),
    )


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir)
