"""Small test tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed responses and CSV cells. Values are drawn from very short lists so
that ties, shared IDs and titles that are substrings of other titles occur frequently.
"""

import json
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, time, timedelta

from chartlens.schemas import TABLES
from tests.support import csv_file, day, reference_track_id, response

ARTIST_NAMES = [
    *(
        "A-B Crew",
        "ab crew",
        "AB:Crew",
        "(to be named)",
        "별빛",
        "ほし",
        "Zoë",
        "zoe",
        "İvy",
        "Glowworm",
        "Glowwarm",
    ),
    *(f"Unit {letter}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"),
]
NAME_VARIANTS = [
    *ARTIST_NAMES,
    "GLOWWORM",
    "Gloworm",
    "Ｇｌｏｗｗｏｒｍ",
    "unit-aa",
    "Nobody Known",
    "★",
]
AGENCIES = ["OTHER", "OTHER", "OTHER", "OTHER", "OTHER", "North", "South", "Unlisted"]
TITLES = [
    *("Glow", "GLOW!", "Glow (Remix)", "Afterglow", "Run", "Run Run"),
    *("별", "달", "Ｒｕｎ", 'Say "Hi",\nNow', "Go", "Hi Now"),
]
VIDEO_TITLE_SUFFIXES = [
    "",
    " MV",
    " M/V",
    " official",
    " Live",
    " EP. 3",
    " 뮤직　비디오",
    " Fan　Cam",
    " Olive",
    "\r\n tail ",
]
IDS = [f"{number:03d}" for number in range(30)]
CHANNEL_IDS = [f"ch{number}" for number in range(8)]
VIDEO_IDS = [f"v{number}" for number in range(40)]
IMAGE_URLS = [
    f"https://img.example/{name}"
    for name in ("a/100x100bb.jpg", "b/100x100.png", "c.jpg", "d.jpg")
]
STATUSES = ["confirmed", "candidate", "unmatched", "Confirmed"]
PLATFORMS = ["apple", "line", "spaceshower"]
COUNTS = [0, 0, 7, 7, 100, 2100, 5_000_000_000, -3]
SUBSCRIBERS = [0, 900, 999_999, 1_000_000, 1_000_000, 2_500_000, 3_000_000]
COUNTER_TEXTS = ["0", "12", "12", "007", "5000000000", "n/a", "1,204", "12.7", "-4", ""]
HISTORY_DATES = [
    day(number)
    for number in (1, 2, 3, 6, 8, 9, 10, 15, 16, 22, 23, 27, 29, 30, 31, 32, 33, 34)
]
RUN_DATES = [day(35), day(36)]


class _TestDataGenerator(random.Random):
    def maybe(self, values: Sequence, null_rate: float = 0.12):
        return None if self.random() < null_rate else self.choice(values)

    def some(self, values: Sequence, fraction: float) -> list:
        return [value for value in values if self.random() < fraction]

    def date(self):
        return self.maybe(
            [day(number) for number in (-300, -6, 1, 2, 8, 15, 25, 27, 40)]
        )

    def date_text(self, suffix: str = ""):
        return self.maybe(
            [
                f"{day(20)}{suffix}",
                f"{day(-9)}{suffix}",
                f"2025-02-30{suffix}",
                "soon",
                "",
            ]
        )

    def video_title(self):
        return self.maybe(
            [self.choice(TITLES) + self.choice(VIDEO_TITLE_SUFFIXES)], 0.05
        )

    def credit(self) -> dict:
        return {
            "track_name": self.maybe(TITLES),
            "artist_name_local": self.maybe(NAME_VARIANTS),
            "artist_name_master": self.maybe(ARTIST_NAMES, 0.3),
            "agency": self.maybe(AGENCIES, 0.3),
            "sub_agency": self.maybe(["Label"], 0.6),
        }

    def arrival(self, row: dict) -> datetime:
        delay = timedelta(hours=self.choice([0, 21, 21, 24, 200]))
        return datetime.combine(row["snapshot_date"], time.min, UTC) + delay

    def landed_again(self, rows: Iterable[dict], key_cols: Sequence[str]) -> list[dict]:
        """Return shuffled rows with row IDs, adding corrections (same key, higher ID) and exact duplicates."""
        rows = list(rows)
        rows += [
            {**self.choice(rows), **{column: row[column] for column in key_cols}}
            for row in self.some(rows, 0.1)
        ]
        self.shuffle(rows)
        rows = [
            {**row, "row_id": row_id, "landed_at": self.arrival(row)}
            for row_id, row in enumerate(rows, start=1)
        ]
        return self.sample(rows, len(rows)) + self.some(rows, 0.05)

    def masters(self) -> dict[str, list[dict]]:
        def make_crosswalk(id_column: str) -> list[dict]:
            return [
                {
                    "platform": platform,
                    id_column: external_id,
                    "artist_name_en": self.maybe([*ARTIST_NAMES, "Off Roster"], 0.25),
                    "source_file": self.maybe(["old.csv"]),
                    "match_status": self.maybe(STATUSES),
                    "observed_name": self.maybe(NAME_VARIANTS),
                    "observed_artist_name": self.maybe(NAME_VARIANTS),
                    "track_name": self.maybe(TITLES, 0.3),
                    "observed_track_name": self.maybe(TITLES),
                    "first_seen": self.date(),
                    "last_seen": self.date(),
                    "notes": self.maybe(["by hand"], 0.5),
                }
                for platform in PLATFORMS
                for external_id in self.some([*IDS, "retired"], 0.8)
            ]

        def make_tokens():
            return self.maybe(
                [
                    self.some(
                        [
                            "youtube",
                            "line",
                            "",
                            None,
                            "chart:line",
                            "manual",
                            "youtube_top10",
                        ],
                        0.3,
                    )
                ]
            )

        agencies = [
            {
                "agency": "North",
                "wikipedia_title": "N",
                "ticker": "007",
                "quote_symbol": "N.X",
            },
            {
                "agency": "South",
                "wikipedia_title": "S",
                "ticker": "08",
                "quote_symbol": "S.X",
                "logo_url": IMAGE_URLS[2],
            },
            {
                "agency": "West",
                "wikipedia_title": "W",
                "ticker": "9",
                "quote_symbol": "W.X",
                "notes": "dormant",
            },
            {"agency": "West Twin", "ticker": "9", "quote_symbol": "W.X"},
        ]
        artists = [
            {
                "row_id": row_id,
                "artist_name_en": name,
                "agency": self.maybe(AGENCIES, 0.05),
                "sub_agency": self.maybe(["Label", "Imprint"], 0.4),
                "youtube_channel_id": self.maybe(CHANNEL_IDS, 0.4),
                "apple_artist_id": self.maybe(IDS[:12], 0.5),
                "wikipedia_title_ja": self.maybe(ARTIST_NAMES[:6], 0.3),
                "wikipedia_title_en": self.maybe(ARTIST_NAMES[:6], 0.3),
                "status": self.maybe(["active", "inactive"]),
                "image_url": self.maybe(IMAGE_URLS, 0.5),
                "source_file": self.choice(["main.csv", "pool.csv"]),
            }
            for row_id, name in enumerate(
                ARTIST_NAMES + self.some(ARTIST_NAMES, 0.3), start=1
            )
        ]
        tracks = [
            {
                "track_id": f"trk_{index}",
                "agency": self.maybe(AGENCIES),
                "artist_name_en": self.maybe(ARTIST_NAMES[:14], 0.05),
                "track_name": self.maybe(TITLES, 0.05),
                "release_date": self.date(),
                "youtube_video_id": self.maybe(VIDEO_IDS, 0.7),
                "artwork_url": self.maybe(IMAGE_URLS, 0.5),
                "status": self.maybe(["active", "active", "retired"], 0.3),
                "platforms": make_tokens(),
                "selection_reason": make_tokens(),
                "first_seen": self.date(),
                "last_seen": self.date(),
            }
            for index in range(90)
        ]
        track_crosswalk = make_crosswalk("external_track_id")
        crosswalk_ids = sorted(
            {
                reference_track_id(row["artist_name_en"], row["track_name"])
                for row in track_crosswalk
            }
        )
        for track, track_id in zip(tracks, self.some(crosswalk_ids, 0.7)):
            track["track_id"] = track_id
        return {
            "agencies": agencies,
            "artists": artists,
            "tracks": tracks,
            "artist_crosswalk": make_crosswalk("external_artist_id"),
            "track_crosswalk": track_crosswalk,
        }

    def places(
        self, chart_ids: Sequence[str], dates: Sequence, ranked: bool
    ) -> Iterator[dict]:
        for chart_id in chart_ids:
            for snapshot_date in self.some(dates, 0.85):
                for rank in self.some(
                    [*range(1, 9), 30, *([] if ranked else [None])], 0.85
                ):
                    credit = self.credit()
                    # The higher IDs never have a master artist name, which forces matching by name alone.
                    ids = IDS[:20] if credit["artist_name_master"] else IDS
                    yield {
                        "snapshot_date": snapshot_date,
                        "chart_id": chart_id,
                        "chart_rank": rank,
                        **credit,
                        "ids": ids,
                    }

    def snapshots(self) -> dict[str, list[dict]]:
        apple_chart = [
            {
                **entry,
                "country": entry["chart_id"][:2],
                "feed_updated": self.maybe(["t1", "t2"], 0.6),
                "apple_artist_id": self.maybe(entry["ids"]),
                "apple_track_id": self.maybe(entry["ids"]),
                "release_date": self.date(),
                "artwork_url": self.maybe(IMAGE_URLS),
                "in_genre": self.random() < 0.6,
            }
            for entry in self.places(
                ["jp1", "jp2", "kr1", "us1", "th1"], HISTORY_DATES, ranked=True
            )
        ]
        apple_chart += [
            {
                **apple_chart[0],
                "chart_id": "still",
                "snapshot_date": date,
                "chart_rank": rank,
                "apple_track_id": track_id,
            }
            for date in HISTORY_DATES
            for rank, track_id in self.some([(1, "001"), (2, None)], 0.8)
        ]
        line_chart = [
            {
                **entry,
                "chart_date": self.choice([entry["snapshot_date"], day(0)]),
                "rank_variation": self.maybe([-5, 0, 3, 40]),
                "is_new": self.random() < 0.2,
                "line_artist_id": self.maybe(entry["ids"]),
                "line_track_id": self.maybe(entry["ids"]),
                "score": self.maybe([0.5, 99.0]),
                "artist_image_url": self.maybe(IMAGE_URLS),
                "album_image_url": self.maybe(IMAGE_URLS),
            }
            for entry in self.places(["jp1", "s2", "s3"], HISTORY_DATES, ranked=False)
        ]
        weekly_chart = [
            {
                **entry,
                "spaceshower_artist_id": self.maybe(entry["ids"]),
                "spaceshower_song_id": self.maybe(entry["ids"]),
            }
            for entry in self.places(
                ["w1", "w2", "jp1"],
                [day(n) for n in (-20, -6, 2, 9, 23, 30, 50)],
                ranked=False,
            )
        ]
        artists = [
            {
                "snapshot_date": date,
                "artist_name": name,
                "agency": self.maybe(
                    [AGENCIES[index % len(AGENCIES)]] * 9 + ["South"], 0.05
                ),
                "sub_agency": self.maybe(["Label"], 0.5),
                "youtube_subscribers": (
                    None if date == day(9) else self.maybe(SUBSCRIBERS)
                ),
                "youtube_total_views": self.maybe(
                    [date.toordinal() % 100 * 1000 + self.randrange(9000)]
                ),
                "youtube_video_count": self.maybe([0, 3, 50]),
                "youtube_channel_thumbnail": self.maybe(IMAGE_URLS, 0.4),
                "wikipedia_pv_ja": self.maybe([0, 10, 30, 90], 0.4),
                "wikipedia_pv_en": self.maybe([0, 10, 30], 0.6),
            }
            for date in self.some(HISTORY_DATES, 0.95)
            for index, name in self.some(list(enumerate(ARTIST_NAMES)), 0.9)
            + self.some(list(enumerate(ARTIST_NAMES, 5)), 0.1)
        ]
        videos = [
            {
                "snapshot_date": date,
                "video_id": video_id,
                "selection": selection,
                "list_rank": self.choice([1, 2]),
                "artist_name": ARTIST_NAMES[(index + (self.random() < 0.1)) % 14],
                "agency": self.maybe(AGENCIES),
                "youtube_channel_id": self.choice(CHANNEL_IDS),
                "title": self.video_title(),
                "published_at": self.date(),
                "view_count": self.maybe(COUNTS),
                "like_count": self.maybe(COUNTS),
                "comment_count": self.maybe(COUNTS),
                "thumbnail_url": self.maybe([*IMAGE_URLS, ""], 0.4),
                "duration_sec": self.maybe([0, 1, 200, 600, 601]),
                "category_id": self.maybe(["10", "10", "24"]),
            }
            for date in self.some(HISTORY_DATES[2:], 0.8)
            for index, video_id in enumerate(VIDEO_IDS)
            for selection in self.some(
                ["recent", "top_views", "hot_mv", "shorts"], 0.35
            )
        ]
        prices = [
            {
                "snapshot_date": date,
                "trade_date": self.choice([date, date, HISTORY_DATES[0]]),
                "agency": agency,
                "ticker": "007",
                "quote_symbol": "N.X",
                "currency": "KRW",
                "close_price": self.choice(close_prices),
            }
            for agency, close_prices in {
                "North": [10.0, 10.5, 12.0],
                "South": [0.1],
                "West": [3.0, 4.0],
            }.items()
            for date in HISTORY_DATES
        ]
        tables = {
            "apple_chart": apple_chart,
            "line_chart": line_chart,
            "weekly_chart": weekly_chart,
            "artist_daily": artists,
            "video_daily": videos,
            "stock_daily": prices,
        }
        return {
            name: self.landed_again(rows, TABLES[name].key)
            for name, rows in tables.items()
        }

    def items(self, factory, max_items: int = 7) -> list:
        return [
            factory()
            for _ in range(self.choice([0, 2, max_items, max_items, max_items]))
        ]

    def payload(self, feed: str) -> dict:
        maybe, ids = self.maybe, [*IDS, " 001 ", ""]

        def make_image():
            return {"url": maybe([*IMAGE_URLS, ""])}

        def make_series(values):
            return [maybe(values, 0.3) for _ in range(self.choice([0, 2, 3, 3]))]

        def make_apple_song():
            genres = self.items(lambda: {"genreId": maybe(["51", "14"])}, 1)
            song = {
                "id": maybe(ids),
                "name": maybe([*TITLES, ""]),
                "releaseDate": self.date_text(),
                "genres": genres,
            }
            return {
                **song,
                "artistId": maybe(ids[:12]),
                "artistName": maybe(NAME_VARIANTS),
                "artworkUrl100": maybe(IMAGE_URLS),
            }

        def make_line_song():
            artist = {
                "artistId": maybe(ids),
                "artistName": maybe(NAME_VARIANTS),
                "imageUrl": maybe(IMAGE_URLS),
            }
            rank = {
                "currentRank": maybe(range(1, 7)),
                "rankVariation": maybe([-1, 9]),
                "isNew": maybe([True, False]),
            }
            song = {
                "trackId": maybe(ids),
                "trackTitle": maybe([*TITLES, ""]),
                "listenedCount": maybe([5, "n/a"]),
            }
            return {
                **song,
                "artists": self.some([artist, {"artistId": "002"}], 0.8),
                "rank": rank,
            }

        def make_weekly_song():
            song = {
                "rank": maybe(["1", "2", "03", "4", "-", ""]),
                "songId": maybe(ids),
                "songTitle": maybe(TITLES),
            }
            return {**song, "artistId": maybe(ids), "artistName": maybe(NAME_VARIANTS)}

        def make_channel():
            counters = {
                name: maybe(COUNTER_TEXTS)
                for name in ("subscriberCount", "viewCount", "videoCount")
            }
            snippet = {
                "title": maybe(["Ours", ""]),
                "thumbnails": {"default": make_image()},
            }
            return {
                "id": maybe([*CHANNEL_IDS, ""]),
                "snippet": snippet,
                "statistics": counters,
            }

        def make_video():
            snippet = {
                "title": self.video_title(),
                "publishedAt": self.date_text("T23:00:00Z"),
            }
            snippet |= {
                "categoryId": maybe(["10", "24", ""]),
                "thumbnails": {"medium": make_image(), "default": make_image()},
            }
            durations = [
                "PT3M",
                " PT45S ",
                "PT10M",
                "PT10M1S",
                "PT1H2M3S",
                "PT",
                "P1DT1H",
                "PT3S2M",
                "3:20",
            ]
            return {
                "id": maybe([*VIDEO_IDS, ""]),
                "snippet": snippet,
                "statistics": {
                    name: maybe(COUNTER_TEXTS)
                    for name in ("viewCount", "likeCount", "commentCount")
                },
                "contentDetails": {"duration": maybe(durations[:3] * 3 + durations)},
            }

        def make_upload():
            return {"contentDetails": {"videoId": maybe(VIDEO_IDS)}}

        def make_quotes():
            quote = {
                name: make_series([9.5, 10.0])
                for name in ("open", "high", "low", "close")
            } | {"volume": make_series([5])}
            meta = {
                "currency": maybe(["JPY", ""]),
                "regularMarketPrice": maybe([11.0], 0.3),
            }
            return {
                "meta": meta,
                "timestamp": make_series([1_743_807_599, 1_743_811_200]),
                "indicators": {"quote": [quote]},
            }

        def make_line_chart():
            chart_date = maybe(
                ["2025.4.5", "2025/04/05", "2025.4/5", "4.5", "2025.13.1", ""]
            )
            return {
                "chartDate": chart_date,
                "items": {"tracks": self.items(make_line_song)},
            }

        payload_factories = {
            "country_chart": lambda: {
                "feed": {"updated": "t3", "results": self.items(make_apple_song)}
            },
            "daily_chart": lambda: {
                "response": {"result": {"chart": make_line_chart()}}
            },
            "weekly_issue": lambda: {
                "date": maybe(
                    ["2025/04/01", "2025/03/25", "2025/04/06", "2025/02/30", ""]
                ),
                "prevHosoDate": maybe(
                    ["/20250325/chart.json", "/123456789/20250318", "20251399/x", ""]
                ),
                "ranking": self.items(make_weekly_song),
            },
            "channel_stats": lambda: {"items": self.items(make_channel)},
            "channel_uploads": lambda: {"items": self.items(make_upload, 70)},
            "channel_top": lambda: {
                "items": self.items(
                    lambda: {**make_video(), "id": {"videoId": maybe(VIDEO_IDS)}}, 14
                )
            },
            "video_details": lambda: {"items": self.items(make_video, 25)},
            "pageviews": lambda: {
                "items": self.items(lambda: {"views": maybe([0, 40])})
            },
            "artist_search": lambda: {
                "results": self.items(
                    lambda: {**make_apple_song(), "primaryGenreName": maybe([""])}
                )
            },
            "channel_search": lambda: {
                "items": self.items(
                    lambda: {"snippet": {"channelId": maybe(CHANNEL_IDS)}}
                )
            },
            "price_bars": lambda: {
                "chart": {
                    "error": maybe([{"code": "x"}], 0.9),
                    "result": self.items(make_quotes, 1),
                }
            },
            "logo_summary": lambda: {"thumbnail": {"source": maybe([*IMAGE_URLS, ""])}},
        }
        return self.without_some_nulls(payload_factories[feed]())

    def without_some_nulls(self, value):
        if isinstance(value, list):
            return [self.without_some_nulls(item) for item in value]
        if isinstance(value, dict):
            retained_fields = {
                name: item
                for name, item in value.items()
                if item is not None or self.random() < 0.5
            }
            return {
                name: self.without_some_nulls(item)
                for name, item in retained_fields.items()
            }
        return value

    def responses(self) -> Iterator[dict]:
        requests_by_feed = {
            "country_chart": [
                ("jp1", "jp"),
                ("jp2", "jp"),
                ("kr1", "kr"),
                ("us1", "us"),
                ("us1", None),
            ],
            "daily_chart": [(chart_id, None) for chart_id in ("jp1", "s2", "s3")],
            "weekly_issue": [(chart_id, None) for chart_id in ("w1", "w1", "w2", "w2")],
            "channel_stats": [(batch, None) for batch in "abc"],
            "channel_uploads": [(channel_id, None) for channel_id in CHANNEL_IDS],
            "channel_top": [(channel_id, None) for channel_id in CHANNEL_IDS],
            "video_details": [(batch, None) for batch in "abcd"],
            "pageviews": [
                (title, lang) for title in ARTIST_NAMES[:6] for lang in ("ja", "en")
            ],
            "artist_search": [
                (name, country)
                for name in ARTIST_NAMES[:20]
                for country in ("jp", "kr")
            ],
            "channel_search": [(name, None) for name in ARTIST_NAMES[:30]],
            "price_bars": [(symbol, None) for symbol in ("N.X", "S.X", "W.X", "Z.X")],
            "logo_summary": [(title, None) for title in "NSW"],
        }
        for feed, requests in requests_by_feed.items():
            for run_date in RUN_DATES:
                for key, locale in requests + self.some(requests, 0.4):
                    text = json.dumps(self.payload(feed), ensure_ascii=False)
                    body = self.maybe(
                        [text] * 20
                        + [text[:-1], text[: len(text) // 2], text + "}", "<html>", ""],
                        0.02,
                    )
                    status = self.maybe([200] * 12 + [429], 0.03)
                    yield response(
                        feed,
                        key,
                        body,
                        run_date=run_date,
                        locale=locale,
                        http_status=status,
                    )

    def csv_file(
        self, feed: str, filename: str, columns: Sequence[str], rows: Sequence[dict]
    ) -> dict:
        header = self.sample(columns, len(columns) - self.choice([0, 0, 1]))
        malformed_values = [
            "",
            "n/a",
            "12.7",
            "1,204",
            "TRUE",
            "yes",
            "2025-02-30",
            "2025-06-01",
            " 5",
            "9" * 30,
        ]
        records = [
            [
                (
                    self.choice(malformed_values)
                    if self.random() < 0.08
                    else row.get(column)
                )
                for column in header
            ]
            for row in self.choices(rows, k=self.choice([0, 12, 12, 12]))
        ]
        return csv_file(
            feed, filename, [header, *records], run_date=self.choice(RUN_DATES)
        )

    def csv_files(self, tables: dict[str, list[dict]]) -> Iterator[dict]:
        for table in (
            "apple_chart",
            "line_chart",
            "artist_daily",
            "video_daily",
            "stock_daily",
        ):
            columns = list(TABLES[table].types)[2:]
            rows = self.sample(
                [
                    row
                    for row in tables[table]
                    if row["snapshot_date"] in HISTORY_DATES[-5:]
                ],
                12,
            )
            for filename in (
                "1.csv",
                "1.csv",
                "2025-04-01.csv",
                "3.csv",
                "summary_1.csv",
                "4.txt",
            ):
                yield self.csv_file(f"csv_{table}", filename, columns, rows)
            yield self.csv_file(f"csv_{table}", "0_old_layout.csv", columns[:-3], rows)
        for filename, extra_column in (
            ("main.csv", "debut_date"),
            ("main.csv", "debut_date"),
            ("pool.csv", "artist_type"),
        ):
            columns = [
                "artist_name_en",
                "agency",
                "apple_artist_id",
                "status",
                extra_column,
            ]
            yield self.csv_file(
                "csv_artist_master", filename, columns, tables["artists"]
            )
        songs = [
            {
                **track,
                "song_rank": index % 5,
                "score": 0.25,
                "chart_points": self.maybe([3.0]),
                "chart_delta": -1.5,
            }
            for index, track in enumerate(tables["tracks"])
        ]
        for stem in (
            "top_2025-02-01",
            "hot_2025-02-01",
            "top_2025-02-02",
            "top_2025-02-02",
            "top_2025-02-30",
            "top_x",
        ):
            metric_column = "chart_points" if stem.startswith("top") else "chart_delta"
            columns = [
                "song_rank",
                "track_id",
                "artist_name_en",
                "track_name",
                "agency",
                "score",
                metric_column,
            ]
            yield self.csv_file("csv_song_ranking", f"{stem}.csv", columns, songs)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every stored table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    tables = generator.masters() | generator.snapshots()
    files = [*generator.responses(), *generator.csv_files(tables)]
    files = [
        {**row, "file_id": file_id}
        for file_id, row in enumerate(generator.sample(files, len(files)), start=1)
    ]
    return tables | {
        "landed_files": files + generator.some(files, 0.05),
        "artist_spellings": [],
    }
