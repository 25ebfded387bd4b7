"""Generate a small fuzzed export that exercises every query with ties, nulls and extreme values.

All data is synthetic, including the garbled text and the malformed response bodies.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.builders import write_export

APP_IDS = [-(2**63), -5, 0, *range(1, 18), 2**63 - 1]
DAYS = [date(2025, 12, 29), date(2026, 1, 4), date(2026, 1, 25), date(2026, 2, 1)]
NAMES = [None, "", " ", "\x1f\xa0", "Zed", " Zed\t", "zed", "Zéd", "Ze"]
NAMES += ["ﬀ", "🎲", 'a,"b"\r\n\\', "NA"]
NUMBERS = [
    "0",
    "1",
    "1",
    "7",
    "7.9",
    " 30 ",
    "1e2",
    "250",
    "-0.0",
    "-3",
    str(2**53 + 1),
    "1e30",
]
NUMBERS += [None, "", "NaN", "1d"]
RELEASE_DATES = [
    "9 Jul, 2024",
    "01  FEB, 2026",
    "3 Feb, 2026",
    "29 Feb, 2025",
    "31 Dec, 2025",
    "2026",
]
MISTYPED_VALUES = [None, True, "1", 2, 1.5, 2**64, [], [1], {}, {"x": 1}]


class RandomRecordGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def some(self, make_item, max_size):
        return self.or_null(
            [self.or_null(make_item()) for _ in range(self.randint(0, max_size))]
        )

    def flag(self):
        return self.pick(True, False, None)

    def instant(self, days=36):
        before_midnight = self.pick(
            timedelta(0), timedelta(microseconds=1), timedelta(hours=12)
        )
        return (
            datetime(2026, 2, 2)
            - timedelta(days=self.randrange(days))
            - before_midnight
        )

    def time_text(self, days=36):
        utc = self.instant(days)
        local = utc.replace(tzinfo=timezone.utc).astimezone(
            timezone(timedelta(hours=-9.5))
        )
        valid_text = self.pick(
            str(utc), f"{utc.isoformat()}Z", f"{utc}+00:00", local.isoformat()
        )
        return (
            valid_text
            if self.random() < 0.9
            else self.pick(None, "2026", "2026-02-30T00:00:00")
        )

    def damaged(self, value):
        """Return a copy of a JSON value with random fields dropped or given the wrong type."""
        if self.random() < 0.04:
            return self.choice(MISTYPED_VALUES)
        if isinstance(value, dict):
            return {
                k: self.damaged(v) for k, v in value.items() if self.random() > 0.04
            }
        return list(map(self.damaged, value)) if isinstance(value, list) else value

    def details(self):
        def make_labels(*ids):
            return self.some(
                lambda: {"id": self.choice(ids), "description": self.choice(NAMES)}, 5
            )

        release = {"coming_soon": self.flag(), "date": self.choice(RELEASE_DATES)}
        price = {
            "final": self.pick(None, -1, 0, 1999),
            "currency": self.pick(None, "USD", "usd"),
            "discount_percent": self.pick(None, -1, 0, 0, 50, 50),
        }
        return {
            "type": self.pick(*["game"] * 8, "Game", None),
            "name": self.choice(NAMES),
            "is_free": self.flag(),
            "required_age": self.choice(NUMBERS),
            "short_description": self.pick(*NAMES, " <b>x</b> < y <> ", "<\n>"),
            "release_date": self.or_null(release),
            "price_overview": self.or_null(price),
            "platforms": self.or_null({"windows": self.flag(), "mac": self.flag()}),
            "genres": make_labels(None, "", "1", "01", "10", "2"),
            "developers": self.some(lambda: self.choice(NAMES), 2),
            "publishers": self.some(lambda: self.choice(NAMES), 1),
            "categories": make_labels(None, -1, 2, 10),
        }

    def reviews(self):
        def make_review():
            return {
                "review_id": self.pick(None, -5, 1, 2, 3),
                "author_id": self.or_null(self.choice(APP_IDS)),
                "review": self.choice(NAMES),
                "voted_up": self.flag(),
                "timestamp_created": self.pick(None, -1, 1_700_000_000, 2**62),
            }

        fields = ["review_score", "total_positive", "total_negative", "total_reviews"]
        summary = self.or_null({field: self.choice(NUMBERS) for field in fields})
        return {
            "success": 1,
            "query_summary": summary,
            "reviews": self.some(make_review, 4),
        }

    def owners(self):
        return {
            "appid": self.or_null(self.choice(APP_IDS)),
            "owners": self.pick(
                None, "0 .. 20,000", "5..5", "2 .. 1", "1 .. 2\n", "1,0 0. .301"
            ),
            "median_playtime": self.pick(None, 0, 3, 10),
            "tags": self.some(lambda: {"tag": self.pick(None, "", " ", *"aAbcd")}, 25),
        }

    def body(self, source, appid):
        def make_apps(id_field):
            entry = {"name": self.choice(NAMES), "discount_percent": self.pick(0, 25)}
            return self.some(lambda: {id_field: self.choice(APP_IDS[:5]), **entry}, 6)

        def make_achievement():
            return {
                "name": self.choice(NAMES),
                "percent": self.pick(*NUMBERS, 4.5, 1e-7),
            }

        ranking = {
            str(app): {"name": self.choice(NAMES)} for app in self.sample(APP_IDS, 8)
        }
        return {
            "catalog": {"response": {"apps": make_apps("appid")}},
            "details": {str(appid): {"success": True, "data": self.details()}},
            "player_counts": {
                "response": {"result": 1, "player_count": self.choice(APP_IDS)}
            },
            "reviews": self.reviews(),
            "achievements": {
                "achievementpercentages": {
                    "achievements": self.some(make_achievement, 4)
                }
            },
            "owners": self.owners(),
            "featured": {
                "status": 1,
                "a": {"items": make_apps("id")},
                'b."c': {"items": make_apps("id")},
            },
        }.get(source, ranking)

    def response(self, sources, days):
        source = self.choice(sources)
        appid = self.or_null(self.choice(APP_IDS))
        body = json.dumps(
            self.damaged(self.body(source, appid)), ensure_ascii=bool(self.flag())
        )
        return {
            "source": source,
            "appid": appid,
            "name": self.choice(NAMES),
            "status": self.pick(*[200] * 30, 403, 429, None),
            "body": self.pick(*[body] * 30, body[:-1], body + "}", None),
            "fetched_at": self.instant(36 if source == "catalog" else days),
        }

    def table(self, num_rows, make_fields):
        """Generate rows with every key column present, in random ingestion order."""
        return [
            {
                "ingest_seq": seq,
                "snapshot_date": self.choice(DAYS),
                "ingested_at": self.instant(),
                "extracted_timestamp": self.time_text(4),
                "name": self.choice(NAMES),
                **dict.fromkeys(["appid", "source_appid"], self.choice(APP_IDS)),
                **make_fields(),
            }
            for seq in self.sample(range(-(2**61), 2**62), num_rows)
        ]


def write_fuzzed_export(output_dir, seed=0):
    generator = RandomRecordGenerator(seed)
    feeds = [
        "catalog",
        "details",
        "player_counts",
        "reviews",
        "achievements",
        "owners",
        "other",
    ]

    def make_player_count():
        return {
            "player_count": generator.choice(NUMBERS),
            "fetched_at": generator.time_text(),
        }

    def make_achievement():
        name = generator.choice(NAMES[:6])
        percent = generator.choice(NUMBERS)
        return {
            "achievement_name": name,
            "percent": percent,
            "fetched_at": generator.time_text(2),
        }

    def make_list_response():
        return generator.response(["top_recent", "top_alltime", "featured"], days=8)

    return write_export(
        output_dir,
        app_catalog=generator.table(150, dict),
        app_details=generator.table(200, generator.details),
        review_snapshots=generator.table(200, generator.reviews),
        owner_estimates=generator.table(200, generator.owners),
        player_count_log=generator.table(1500, make_player_count),
        achievement_log=generator.table(1000, make_achievement),
        api_responses=generator.table(700, lambda: generator.response(feeds, days=2)),
        list_responses=generator.table(120, make_list_response),
    )
