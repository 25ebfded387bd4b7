"""Select the apps that the collectors should poll next."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from ludomart import schemas
from ludomart.bronze.decode import TOP_LISTS, decode_top_lists, filter_valid_top_lists
from ludomart.functions.text import has_text
from ludomart.operators.dedupe import keep_last
from ludomart.operators.ranking import sample_exact, top_n
from ludomart.operators.shaping import conform_to_schema, union_all
from ludomart.session import materialize

# Apps per collection run, maximum share taken from the top lists, and seed for sampling the rest.
TARGET_COUNT = 600
POPULAR_SHARE = 0.4
SAMPLE_SEED = 42


def filter_named_apps(catalog: DataFrame) -> DataFrame:
    """Drop catalog rows with blank names, which are placeholders or delisted items."""
    return catalog.where(has_text(col("name")))


def get_eligible_apps(catalog: DataFrame) -> DataFrame:
    """Deduplicate a catalog snapshot's named apps by `appid`, keeping the name that sorts first."""
    return filter_named_apps(catalog).groupBy("appid").agg(F.min("name").alias("name"))


def get_top_list_apps(list_responses: DataFrame) -> DataFrame:
    """Concatenate the apps from the latest top lists, with `place` as the sort key.

    An app on both lists keeps its first position and its last name. If the latest response for a
    list failed, that list is treated as empty rather than falling back to a stale ranking.
    """
    top_lists = list_responses.where(col("source").isin(*TOP_LISTS))
    latest_lists = keep_last(top_lists, ["source"], ["ingest_seq"])
    list_no = array_position(lit(list(TOP_LISTS)), col("source"))
    ranked = decode_top_lists(filter_valid_top_lists(latest_lists)).select(
        "appid", "name", struct(list_no.alias("list_no"), "pos").alias("place")
    )
    return keep_last(ranked, ["appid"], ["place"], place=F.min("place"))


def filter_apps_in_catalog(top_list_apps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the top-list apps that appear in the catalog with a non-blank name.

    An inner join lets Spark broadcast the small top lists and avoid shuffling the catalog, which a
    semi-join in this direction would not.
    """
    return (
        filter_named_apps(catalog)
        .select("appid")
        .join(top_list_apps, "appid")
        .distinct()
    )


def select_popular_apps(
    catalog: DataFrame,
    list_responses: DataFrame,
    count: int,
    popular_share: float = POPULAR_SHARE,
) -> DataFrame:
    """Select the top-ranked catalog apps, up to `popular_share` of the `count` targets."""
    candidates = filter_apps_in_catalog(
        materialize(get_top_list_apps(list_responses)), catalog
    )
    return top_n(candidates, ["place"], int(count * popular_share)).select(
        col("pos").cast("bigint"), "appid", "name"
    )


def get_unselected_apps(catalog: DataFrame, selected_apps: DataFrame) -> DataFrame:
    """Return the eligible apps that are not in `selected_apps`."""
    return get_eligible_apps(catalog).join(selected_apps, "appid", "left_anti")


def select_targets(
    catalog: DataFrame,
    list_responses: DataFrame,
    count: int = TARGET_COUNT,
    popular_share: float = POPULAR_SHARE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Select `count` apps to poll: popular apps for rich data, then a seeded sample for coverage."""
    popular = materialize(
        select_popular_apps(catalog, list_responses, count, popular_share)
    )
    sampled = sample_exact(get_unselected_apps(catalog, popular), "appid", count, seed)
    candidates = union_all(
        df.select(col("pos").alias("place"), "appid", "name", lit(pool).alias("pool"))
        for pool, df in {"popular": popular, "random": sampled}.items()
    )
    return conform_to_schema(
        top_n(candidates, ["pool", "place"], count), schemas.TARGETS
    )


def pending_targets(
    targets: DataFrame, stored_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per (source, target) pair that has not been fetched yet.

    `stored_by_source` maps each source to its stored `appid`s. A single join covers all sources.
    """
    stored_apps = union_all(
        df.select("appid", lit(source).alias("source"))
        for source, df in stored_by_source.items()
    )
    source_exprs = [
        when(bool_or(col("source") == source), source) for source in stored_by_source
    ]
    completed_by_app = stored_apps.groupBy("appid").agg(
        array(*source_exprs).alias("done")
    )
    pending_sources = array_except(
        lit(list(stored_by_source)), coalesce("done", array())
    )
    return targets.join(completed_by_app, "appid", "left").select(
        explode(pending_sources).alias("source"), "appid", "name"
    )
