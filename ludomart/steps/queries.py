"""Queries that run a single pipeline step over full tables.

Use these to trace an unexpected value in the warehouse. They show raw and parsed values side by
side, the rows that pass a filter, or a table after a storage round trip. They call the same code
as the loads. Steps that write data use a scratch warehouse.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from ludomart import schemas
from ludomart.bronze import decode, load, targets
from ludomart.functions import numbers, text, times
from ludomart.gold import star
from ludomart.operators import dedupe, dimensions, ranking
from ludomart.operators.numbering import number_rows
from ludomart.operators.shaping import conform_to_schema
from ludomart.plans.status import summarize_loads
from ludomart.plans.tables import REPORTING_DAY, open_raw, open_tables
from ludomart.silver import achievements, games, player_counts, reviews
from ludomart.silver.load import build_silver_table, load_silver
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import RawLayer, Warehouse


def _import_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> RawLayer:
    warehouse = Warehouse(spark)
    load.import_export(ExportReader(spark, data_dir), warehouse, [table_name])
    return warehouse.raw


def _read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_raw(spark, data_dir).details.read()


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportReader(spark, data_dir).api_responses.read()


def _read_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_raw(spark, data_dir).top_lists.read()


# Storage


def scan_latest_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest Parquet catalog snapshot, identified by its partition directory name."""
    return _import_raw_table(spark, data_dir, "catalog").catalog.latest()


def scan_latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scalar fields of the latest JSON store-page snapshot."""
    return (
        _import_raw_table(spark, data_dir, "details")
        .details.latest()
        .select(
            "ingest_seq",
            "snapshot_date",
            "source_appid",
            "type",
            "name",
            "short_description",
        )
    )


def scan_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full player-count log from CSV. Empty strings are read as null."""
    log = _import_raw_table(spark, data_dir, "player_counts").player_counts
    return log.read().select(*schemas.PLAYER_COUNT_LOG)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prices from the stored games table, scanning only the selected columns."""
    warehouse = Warehouse(spark)
    build_silver_table(open_raw(spark, data_dir), warehouse, "games")
    return warehouse["games"].select("appid", "is_free", "price_final", "currency")


def sink_parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest newer catalog runs, overwriting only their dates, and return all snapshots."""
    raw = _import_raw_table(spark, data_dir, "catalog")
    load.ingest_catalog(_read_api_responses(spark, data_dir), raw)
    return raw.catalog.read()


def sink_json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add landed owner estimates to the existing records and return all owner snapshots."""
    owners = _import_raw_table(spark, data_dir, "owners").owners
    load.ingest_owner_estimates(_read_api_responses(spark, data_dir), owners)
    return owners.read().select("ingest_seq", "snapshot_date", "appid", "owners")


def sink_minute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest featured pages and return each minute's `response_seq` and payload size."""
    featured = Warehouse(spark).raw.featured
    load.ingest_featured(ExportReader(spark, data_dir).list_responses.read(), featured)
    return featured.read().select(
        "minute_key", "response_seq", length("payload").alias("size")
    )


def sink_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed polls to the player-count log and return the full log."""
    log = _import_raw_table(spark, data_dir, "player_counts").player_counts
    load.ingest_player_counts(_read_api_responses(spark, data_dir), log)
    return log.read().select("ingest_seq", "response_seq", "appid", "player_count")


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews table from the oldest snapshot, then overwrite it with the latest."""
    snapshots = open_raw(spark, data_dir).reviews
    warehouse = Warehouse(spark)
    warehouse.store(
        "reviews", reviews.clean_reviews(snapshots.read_days(snapshots.days()[:1]))
    )
    return warehouse.store("reviews", reviews.clean_reviews(snapshots.latest()))


# Decoding


def decode_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the apps from each day's latest complete catalog run."""
    responses = _read_api_responses(spark, data_dir)
    return decode.decode_catalog(responses, decode.summarize_catalog_runs(responses))


def decode_top_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ranked apps from each valid top-list response."""
    return decode.decode_top_lists(
        decode.filter_valid_top_lists(_read_top_lists(spark, data_dir))
    ).drop("status")


def decode_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the type and name from each successful store-page response, including duplicates."""
    pages = decode.decode_details(_read_api_responses(spark, data_dir))
    return decode.to_snapshot_records(pages, schemas.DETAILS_PAYLOAD).select(
        "response_seq", "snapshot_date", "source_appid", "extracted_at", "type", "name"
    )


def decode_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each successful player-count poll."""
    return decode.decode_player_counts(_read_api_responses(spark, data_dir))


def decode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful review response with its full payload, including duplicates."""
    return decode.decode_reviews(_read_api_responses(spark, data_dir))


def decode_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode responses into one row per achievement."""
    return decode.decode_achievements(_read_api_responses(spark, data_dir))


def decode_owner_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty owner estimate with its full payload, including duplicates."""
    return decode.decode_owner_estimates(_read_api_responses(spark, data_dir))


def decode_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full featured page for each minute."""
    return decode.load_featured_pages(open_raw(spark, data_dir))


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage columns of each review record, including requested app and fetch time."""
    records = decode.to_snapshot_records(
        decode_reviews(spark, data_dir), {"success": "bigint"}
    )
    return records.select(
        "response_seq", "source_appid", "source_name", "extracted_timestamp"
    )


# Projections, filters and reshaping


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the catalog to the targets schema, filling missing columns with typed nulls."""
    return conform_to_schema(open_raw(spark, data_dir).catalog.read(), schemas.TARGETS)


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the store pages from all snapshots to games."""
    pages = _read_details(spark, data_dir).where(games.is_game())
    return pages.select("ingest_seq", "snapshot_date", "source_appid", "name")


def filter_blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-blank name from all catalog snapshots."""
    return targets.filter_named_apps(open_raw(spark, data_dir).catalog.read())


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid achievement log rows, before rescaling and deduplication."""
    return achievements.parse_valid_achievements(
        open_raw(spark, data_dir).achievements.read()
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flags and currency from the nested structs of each store page."""
    return games.flatten_pages(_read_details(spark, data_dir), "ingest_seq").select(
        "ingest_seq", "coming_soon", "currency", "on_windows", "on_mac", "on_linux"
    )


def explode_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each store page into one row per genre entry."""
    return dimensions.explode_structs(
        _read_details(spark, data_dir), "ingest_seq", "genres"
    )


def explode_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each store page into one row per distinct, trimmed publisher name."""
    return dimensions.explode_names(
        _read_details(spark, data_dir), "ingest_seq", "publishers", "name"
    )


# Joins and unions


def union_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest top lists, keeping each app's first position and last-seen name."""
    return targets.get_top_list_apps(_read_top_lists(spark, data_dir)).select(
        "appid", "name", "place.*"
    )


def semi_join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps from the latest top lists that exist in the latest catalog."""
    catalog = open_raw(spark, data_dir).catalog.latest()
    matched_apps = targets.filter_apps_in_catalog(
        targets.get_top_list_apps(_read_top_lists(spark, data_dir)), catalog
    )
    return matched_apps.select("appid", "name", "place.*")


def limit_quota(
    spark: SparkSession, data_dir: str, target_count: int = 50
) -> DataFrame:
    """Select the popular pool. The default `target_count` is small enough to hit its quota."""
    catalog = open_raw(spark, data_dir).catalog.latest()
    return targets.select_popular_apps(
        catalog, _read_top_lists(spark, data_dir), target_count
    )


def anti_join_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates for the random pool, excluding apps already in the popular pool."""
    catalog = open_raw(spark, data_dir).catalog.latest()
    return targets.get_unselected_apps(
        catalog, limit_quota(spark, data_dir, targets.TARGET_COUNT)
    )


def union_pools(
    spark: SparkSession, data_dir: str, target_count: int = 150
) -> DataFrame:
    """Select a small run of `target_count` targets: the popular pool, then the random pool."""
    catalog = open_raw(spark, data_dir).catalog.latest()
    return targets.select_targets(
        catalog, _read_top_lists(spark, data_dir), target_count
    )


def anti_join_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible apps missing from the latest store-page snapshot."""
    raw = open_raw(spark, data_dir)
    stored_apps = {"details": load.get_stored_apps(raw.details.latest())}
    return targets.pending_targets(
        targets.get_eligible_apps(raw.catalog.latest()), stored_apps
    )


def lookup_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each store page to the surrogate keys of its publishers."""
    pages = _read_details(spark, data_dir)
    return dimensions.named_dimension(
        pages, "ingest_seq", "publishers", "publisher"
    ).bridge


def cross_join_dates(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Pair each game with each of the last 30 days, using an explode instead of a join."""
    date_col = times.explode_date_range(lit(today - timedelta(days=29)), lit(today))
    return open_tables(spark, data_dir)["dim_game"].select(
        "appid", date_col.alias("date")
    )


# Aggregates


def modal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent label for each genre ID across all store pages."""
    return dimensions.get_most_frequent_label(
        explode_structs(spark, data_dir), "id", "description"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category IDs for each store page."""
    pages = _read_details(spark, data_dir)
    return dimensions.labelled_dimension(
        pages, "ingest_seq", "categories", "category"
    ).bridge


def min_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar start date: the earliest release date, or a default if there is none."""
    return star.get_calendar_start(open_tables(spark, data_dir)["games"])


def rescale_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid completion rates before and after rescaling. The scale is detected log-wide."""
    log = open_raw(spark, data_dir).achievements.read()
    is_fraction = lit(achievements.uses_fraction_scale(log))
    return achievements.parse_valid_achievements(log).select(
        "ingest_seq",
        col("percent").alias("given"),
        is_fraction.alias("rescaled"),
        achievements.to_percent(col("percent"), is_fraction).alias("percent"),
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver load metrics: read, invalid, duplicate and written rows, plus app counts."""
    warehouse = Warehouse(spark)
    load_results = load_silver(open_raw(spark, data_dir), warehouse)
    return summarize_loads(warehouse, load_results, ["apps"]).drop(
        "layer", "status", "row_count"
    )


# Ordering: deduplication, surrogate keys and sampling


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest store page for each game in each snapshot."""
    latest_pages = games.get_latest_game_pages(_read_details(spark, data_dir))
    return latest_pages.select(
        "snapshot_date", "source_appid", "ingest_seq", "extracted_timestamp"
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls, keeping the last valid row ingested for each poll key."""
    polls = player_counts.parse_valid_polls(
        open_raw(spark, data_dir).player_counts.read()
    )
    return dedupe.keep_last(polls, player_counts.POLL_KEY, ["ingest_seq"])


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first store page ingested for each app."""
    first_pages = dedupe.keep_first(
        _read_details(spark, data_dir), ["source_appid"], ["ingest_seq"]
    )
    return first_pages.select(
        "source_appid", "ingest_seq", "snapshot_date", "type", "name"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys 1 to N, in name order, to the publishers from all store pages."""
    pages = _read_details(spark, data_dir)
    return dimensions.named_dimension(
        pages, "ingest_seq", "publishers", "publisher"
    ).dimension


def sort_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the genre dimension's rows in ID order. IDs are strings, so 10 sorts before 2."""
    return number_rows(open_tables(spark, data_dir)["dim_genre"], ["genre_id"], "pos")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 600 eligible apps."""
    apps = targets.get_eligible_apps(open_raw(spark, data_dir).catalog.latest())
    return ranking.sample_exact(
        apps, "appid", targets.TARGET_COUNT, targets.SAMPLE_SEED
    )


# Text, numbers and dates


def clean_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store description before and after stripping HTML tags."""
    pages = _read_details(spark, data_dir).select("ingest_seq", "short_description")
    return pages.withColumn("clean", text.strip_html(col("short_description")))


def clean_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog name before and after trimming Unicode whitespace."""
    catalog = open_raw(spark, data_dir).catalog.read()
    return catalog.drop("ingested_at").withColumn("clean", text.strip(col("name")))


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw release date alongside its parsed value."""
    raw_date = col("release_date.date")
    return _read_details(spark, data_dir).select(
        "ingest_seq",
        raw_date.alias("given"),
        times.parse_release_date(raw_date).alias("release_date"),
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw poll timestamp alongside its parsed value."""
    log = open_raw(spark, data_dir).player_counts.read()
    raw_ts = col("fetched_at")
    return log.select(
        "ingest_seq",
        raw_ts.alias("given"),
        times.parse_instant(raw_ts).alias("fetched_at"),
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw player count alongside its value as a double and, if valid, as a count."""
    log = open_raw(spark, data_dir).player_counts.read()
    raw_count = col("player_count")
    return log.select(
        "ingest_seq",
        raw_count.alias("given"),
        numbers.parse_double(raw_count).alias("number"),
        numbers.parse_count(raw_count).alias("player_count"),
    )


def price_from_minor_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store page's price, converted from minor to major currency units."""
    pages = games.flatten_pages(_read_details(spark, data_dir), "ingest_seq")
    return pages.select("ingest_seq", "is_free", "price_final", "currency")


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review record's positive ratio, or null if it has no reviews."""
    records = reviews.with_review_measures(open_raw(spark, data_dir).reviews.read())
    return records.select(
        "ingest_seq", "total_positive", "total_reviews", "positive_ratio", "has_reviews"
    )


def clip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completion rate in the log before and after clipping to [0, 100]."""
    log = achievements.parse_achievements(open_raw(spark, data_dir).achievements.read())
    clipped = numbers.clip(col("percent"), 0.0, 100.0)
    return log.select("ingest_seq", "percent", clipped.alias("clipped"))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key of each achievement log row, or null if its timestamp is invalid."""
    fetch_date = times.utc_day(times.parse_instant(col("fetched_at")))
    log = open_raw(spark, data_dir).achievements.read()
    return log.select("ingest_seq", times.date_key(fetch_date).alias("date_id"))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes from each game's release date."""
    release_dates = open_tables(spark, data_dir)["games"].select(
        "appid", "release_date"
    )
    return release_dates.withColumns(times.calendar_attributes(col("release_date")))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per app and day, from the app's first poll to its last."""
    poll_date = times.utc_day(col("fetched_at"))
    polls = player_counts.parse_valid_polls(
        open_raw(spark, data_dir).player_counts.read()
    )
    date_ranges = polls.groupBy("appid").agg(
        F.min(poll_date).alias("first"), F.max(poll_date).alias("last")
    )
    return date_ranges.select(
        "appid", times.explode_date_range(col("first"), col("last")).alias("date")
    )
