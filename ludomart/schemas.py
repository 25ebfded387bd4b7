"""Explicit schemas for all data the warehouse reads or writes. Schema inference is never used.

A schema is an ordered mapping of column names to Spark SQL types.
"""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def omit_columns(schema: Schema, *col_names: str) -> Schema:
    """Return a copy of the schema without the given columns."""
    return {
        name: data_type for name, data_type in schema.items() if name not in col_names
    }


# Landed API responses. A null status means that the request raised an exception.

API_RESPONSES = {
    "ingest_seq": "bigint",
    "source": "string",
    "appid": "bigint",
    "name": "string",
    "status": "int",
    "body": "string",
    "fetched_at": "timestamp",
}
LIST_RESPONSES = omit_columns(API_RESPONSES, "appid", "name")

# Payload fields used by the warehouse. Values parsed in the silver layer are kept as strings.

GAME_LISTS = {
    "genres": "array<struct<id:string,description:string>>",
    "developers": "array<string>",
    "publishers": "array<string>",
    "categories": "array<struct<id:bigint,description:string>>",
}
DETAILS_PAYLOAD = {
    "type": "string",
    "name": "string",
    "is_free": "boolean",
    "required_age": "string",
    "short_description": "string",
    "release_date": "struct<coming_soon:boolean,date:string>",
    "price_overview": "struct<final:bigint,currency:string,initial:bigint,discount_percent:bigint>",
    "platforms": "struct<windows:boolean,mac:boolean,linux:boolean>",
    **GAME_LISTS,
}
REVIEWS_PAYLOAD = {
    "query_summary": (
        "struct<num_reviews:string,review_score:string,review_score_desc:string,"
        "total_positive:string,total_negative:string,total_reviews:string>"
    ),
    "reviews": (
        "array<struct<review_id:bigint,author_id:bigint,language:string,review:string,"
        "voted_up:boolean,votes_up:bigint,timestamp_created:bigint>>"
    ),
}
OWNERS_PAYLOAD = {
    "appid": "bigint",
    "name": "string",
    "owners": "string",
    "median_playtime": "bigint",
    "tags": "array<struct<tag:string,votes:bigint>>",
}

# Raw tables. ingest_seq records ingestion order; it is unique within a table but not contiguous.

CATALOG = {
    "appid": "bigint",
    "name": "string",
    "ingested_at": "timestamp",
    "snapshot_date": "date",
}
_SNAPSHOT_RECORD = {
    "ingest_seq": "bigint",
    "snapshot_date": "date",
    "extracted_timestamp": "string",
}
DETAILS = {**_SNAPSHOT_RECORD, "source_appid": "bigint", **DETAILS_PAYLOAD}
REVIEW_SNAPSHOTS = {
    **_SNAPSHOT_RECORD,
    "source_appid": "bigint",
    "source_name": "string",
    "success": "int",
    **REVIEWS_PAYLOAD,
}
OWNER_SNAPSHOTS = {**_SNAPSHOT_RECORD, **OWNERS_PAYLOAD}
PLAYER_COUNT_LOG = {
    "ingest_seq": "bigint",
    "appid": "bigint",
    "name": "string",
    "player_count": "string",
    "fetched_at": "string",
}
ACHIEVEMENT_LOG = {
    "ingest_seq": "bigint",
    "appid": "bigint",
    "name": "string",
    "achievement_name": "string",
    "percent": "string",
    "fetched_at": "string",
}
RAW_TABLES = {
    "catalog": CATALOG,
    "details": DETAILS,
    "player_counts": PLAYER_COUNT_LOG,
    "reviews": REVIEW_SNAPSHOTS,
    "achievements": ACHIEVEMENT_LOG,
    "owners": OWNER_SNAPSHOTS,
}
CATALOG_PAGES = {**LIST_RESPONSES, "snapshot_date": "date"}
FEATURED = {
    "minute_key": "string",
    "response_seq": "bigint",
    "extracted_timestamp": "string",
    "payload": "string",
}
TARGETS = {"pos": "bigint", "appid": "bigint", "name": "string", "pool": "string"}

# Silver tables.

GAMES = {
    "appid": "bigint",
    "name": "string",
    "is_free": "boolean",
    "type": "string",
    "coming_soon": "boolean",
    "release_date": "date",
    "price_final": "double",
    "currency": "string",
    "required_age": "double",
    "short_description": "string",
    "on_windows": "boolean",
    "on_mac": "boolean",
    "on_linux": "boolean",
    **GAME_LISTS,
}
PLAYER_COUNTS = {"appid": "bigint", "fetched_at": "timestamp", "player_count": "bigint"}
REVIEWS = {
    "appid": "bigint",
    "fetched_at": "timestamp",
    "total_reviews": "bigint",
    "total_positive": "bigint",
    "total_negative": "bigint",
    "review_score": "bigint",
    "review_score_desc": "string",
    "positive_ratio": "double",
    "has_reviews": "boolean",
}
ACHIEVEMENTS = {
    "appid": "bigint",
    "achievement_name": "string",
    "percent": "double",
    "fetched_at": "timestamp",
}
OWNER_ESTIMATES = {
    "appid": "bigint",
    "fetched_at": "timestamp",
    "owners_low": "bigint",
    "owners_high": "bigint",
    "owners_mid": "double",
    "median_playtime": "bigint",
}
REVIEW_TEXTS = {
    "appid": "bigint",
    "review_id": "bigint",
    "author_id": "bigint",
    "language": "string",
    "review": "string",
    "voted_up": "boolean",
    "votes_up": "bigint",
    "created_at": "timestamp",
    "first_seen": "date",
    "last_seen": "date",
}
QUARANTINE = {
    "log_name": "string",
    "ingest_seq": "bigint",
    "appid": "bigint",
    "reason": "string",
    "superseded_by": "bigint",
    "raw_row": "string",
}

# Gold tables.

DIM_GAME = {
    "appid": "bigint",
    "name": "string",
    "is_free": "boolean",
    "price_final": "double",
    "currency": "string",
    "release_date": "date",
    "coming_soon": "boolean",
    "required_age": "double",
    "on_windows": "boolean",
    "on_mac": "boolean",
    "on_linux": "boolean",
    "short_description": "string",
}
DIM_GENRE = {"genre_id": "string", "genre_name": "string"}
GAME_GENRE = {"appid": "bigint", "genre_id": "string"}
DIM_CATEGORY = {"category_id": "bigint", "category_name": "string"}
GAME_CATEGORY = {"appid": "bigint", "category_id": "bigint"}
DIM_DEVELOPER = {"developer_id": "bigint", "developer_name": "string"}
GAME_DEVELOPER = {"appid": "bigint", "developer_id": "bigint"}
DIM_PUBLISHER = {"publisher_id": "bigint", "publisher_name": "string"}
GAME_PUBLISHER = {"appid": "bigint", "publisher_id": "bigint"}
DIM_DATE = {
    "date_id": "int",
    "date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "day_name": "string",
    "is_weekend": "boolean",
}
FACT_PLAYER_COUNT = {"appid": "bigint", "date_id": "int", **PLAYER_COUNTS}
REVIEW_TOTALS = omit_columns(REVIEWS, "review_score_desc")
FACT_REVIEWS = {"appid": "bigint", "date_id": "int", **REVIEW_TOTALS}
FACT_ACHIEVEMENTS = {
    "appid": "bigint",
    "achievement_name": "string",
    "date_id": "int",
    "fetched_at": "timestamp",
    "percent": "double",
}
GOLD_KEYS = {
    "dim_game": ["appid"],
    "dim_genre": ["genre_id"],
    "game_genre": ["appid", "genre_id"],
    "dim_category": ["category_id"],
    "game_category": ["appid", "category_id"],
    "dim_developer": ["developer_id"],
    "game_developer": ["appid", "developer_id"],
    "dim_publisher": ["publisher_id"],
    "game_publisher": ["appid", "publisher_id"],
    "dim_date": ["date_id"],
    "fact_player_count": ["appid", "fetched_at"],
    "fact_reviews": ["appid", "fetched_at"],
    "fact_achievements": ["appid", "achievement_name", "fetched_at"],
}
FACT_FEATURED = {
    "minute_key": "string",
    "section": "string",
    "pos": "int",
    "appid": "bigint",
    "date_id": "int",
    "extracted_at": "timestamp",
    "name": "string",
    "discount_percent": "bigint",
    "price_final": "double",
    "currency": "string",
}
FACT_GAME_METRICS = {
    "appid": "bigint",
    "name": "string",
    "polls": "bigint",
    "latest_players": "bigint",
    "peak_players": "bigint",
    "mean_players": "double",
    "total_reviews": "bigint",
    "total_positive": "bigint",
    "review_score": "bigint",
    "positive_ratio": "double",
    "achievements": "bigint",
    "mean_percent": "double",
}
DAILY_PLAYER_STATS = {
    "appid": "bigint",
    "date_id": "int",
    "polls": "bigint",
    "min_players": "bigint",
    "peak_players": "bigint",
    "mean_players": "double",
    "peak_at": "timestamp",
    "last_players": "bigint",
}

# Change feed. Each change record has these metadata columns, followed by its gold table's columns.

CHANGE_METADATA = {
    "dwh_batch_id": "int",
    "dwh_load_timestamp": "timestamp",
    "action": "string",
}
LOAD_AUDIT = {
    "dwh_batch_id": "int",
    "table_name": "string",
    "inserted": "bigint",
    "updated": "bigint",
    "deleted": "bigint",
    "unchanged": "bigint",
    "row_count": "bigint",
    "dwh_load_timestamp": "timestamp",
}

# History tables, accumulated across snapshots.

REVIEW_HISTORY = {"appid": "bigint", "snapshot_date": "date", **FACT_REVIEWS}
KNOWN_GAMES = {
    "appid": "bigint",
    "name": "string",
    "is_free": "boolean",
    "price_final": "double",
    "currency": "string",
    "release_date": "date",
    "first_seen": "date",
    "last_seen": "date",
    "changes": "bigint",
}
MERGED_SNAPSHOTS = {"snapshot_date": "date", "version": "string"}
KNOWN_DEVELOPERS = {**DIM_DEVELOPER, "first_seen": "date"}
KNOWN_PUBLISHERS = {**DIM_PUBLISHER, "first_seen": "date"}
PRICE_HISTORY = {
    "appid": "bigint",
    "version_no": "int",
    "price_final": "double",
    "currency": "string",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}

# Incrementally merged tables. They retain ingest_seq so that a replayed or late batch can never
# overwrite a more recently ingested row.

LIVE_PLAYER_COUNT = {**FACT_PLAYER_COUNT, "ingest_seq": "bigint"}
CURRENT_PLAYERS = {
    **PLAYER_COUNTS,
    "first_seen_at": "timestamp",
    "ingest_seq": "bigint",
}
CLOSING_COUNTS = {**PLAYER_COUNTS, "stat_date": "date", "ingest_seq": "bigint"}
GENRE_ACTIVITY = {
    "genre_id": "string",
    "stat_date": "date",
    "games": "bigint",
    "players": "bigint",
}
LIVE_REVIEW_TOTALS = {**REVIEW_TOTALS, "ingest_seq": "bigint"}
RESPONSE_HEALTH = {
    "source": "string",
    "window_start": "timestamp",
    "responses": "bigint",
    "problems": "bigint",
    "throttled": "bigint",
    "problem_share": "double",
    "window_date": "date",
}
