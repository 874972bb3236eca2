"""Ready-made jobs over a folder of the rating service's tables.

Each function takes a Spark session and the folder that holds the tables
(``ratings.parquet``, ``destinations.parquet`` and so on), runs one job
over whole tables and returns its result as a DataFrame.  Jobs that
write tables put them in a fresh folder under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.operators import (
    co_likes,
    fair_scores,
    feed_reports,
    fold_in,
    history,
    list_quality,
    names,
    profile,
    quality,
    recommend,
    sketches,
    split,
    tuning,
)
from roamlens.operators.topk import top_k_pairs
from roamlens.plans import erasure, ingest, merges, retrain
from roamlens.sources import csv_files
from roamlens.sources.model_store import ModelStore
from roamlens.sources.tables import DESTINATIONS, PARAM_GRID, RATINGS, Tables, load_table, table_path
from roamlens.sources.versioned import VersionedTable
from roamlens.sources.workspace import new_work_dir, stored
from roamlens.streaming import feed as streams

# Travelers looked up by the per-traveler reports unless others are given.
DEFAULT_TRAVELERS = (1, 10)
FEED = ("user_id", "dest_id", "rating")


def _valid(t: Tables, columns=FEED) -> DataFrame:
    return quality.valid_ratings(t.ratings, columns)


def _split(t: Tables):
    return split.train_test(_valid(t))


# Data quality ---------------------------------------------------------------

def ingest_rating_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    root = new_work_dir(spark, "uploads")
    result = ingest.ingest_uploads(spark, t.upload_lines, f"{root}/ratings", f"{root}/quarantine")
    return result.accepted.select("file_name", "line_no", "user_id", "dest_id", "rating")


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.feed_report(t.ratings, t.destinations, t.travelers)


def quarantine_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    path = f"{new_work_dir(spark, 'quarantine')}/ratings"
    quality.quarantine_ratings(t.ratings).write.parquet(path)
    return spark.read.parquet(path)


def dedupe_exact_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_exact(Tables(spark, base_dir).ratings)


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.orphan_ids(t.ratings, t.destinations, t.travelers)


def normalize_destination_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return names.normalize_destination_names(Tables(spark, base_dir).destinations)


def source_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable and unusable feed rows per cleaned channel."""
    return feed_reports.source_quality(Tables(spark, base_dir).ratings)


def rating_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly count and mean per destination beside its overall mean."""
    return feed_reports.rating_drift_by_month(_valid(Tables(spark, base_dir), FEED + ("rated_at",)))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late usable rows arrive, per channel, in delay buckets."""
    return feed_reports.late_arrival_profile(_valid(Tables(spark, base_dir), FEED + ("rated_at", "received_at", "source")))


# Files ------------------------------------------------------------------------

def write_ratings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'ratings-csv')}/ratings"
    csv_files.write_ratings_csv(Tables(spark, base_dir).ratings, path, mode="overwrite")
    return csv_files.written_data_lines(spark, path, csv_files.RATINGS_HEADER).select("line")


def write_destinations_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'destinations-csv')}/destinations"
    csv_files.write_destinations_csv(Tables(spark, base_dir).destinations, path, mode="overwrite")
    return csv_files.numbered_catalogue_lines(spark, path)


# Profiles ---------------------------------------------------------------------


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dataset_counts(_valid(Tables(spark, base_dir)))


def matrix_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.matrix_sparsity(_valid(Tables(spark, base_dir)))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.rating_distribution(_valid(Tables(spark, base_dir)))


def destination_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.destination_rating_stats(_valid(Tables(spark, base_dir)))


def filter_min_support(spark: SparkSession, base_dir: str, min_ratings: int = 5) -> DataFrame:
    return profile.filter_min_support(profile.destination_rating_stats(_valid(Tables(spark, base_dir))), min_ratings)


def most_rated_destinations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base_dir)
    return profile.most_rated_destinations(_valid(t), t.destinations, k)


def highest_rated_destinations(spark: SparkSession, base_dir: str, k: int = 10, min_ratings: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return profile.highest_rated_destinations(_valid(t), t.destinations, k, min_ratings)


def preview_ratings(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return profile.preview(_valid(Tables(spark, base_dir)), n)


def traveler_activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.traveler_activity_stats(_valid(Tables(spark, base_dir), FEED + ("rated_at",)))


def known_travelers(spark: SparkSession, base_dir: str, user_ids=DEFAULT_TRAVELERS) -> DataFrame:
    return profile.known_travelers(_valid(Tables(spark, base_dir)), user_ids)


def traveler_history(spark: SparkSession, base_dir: str, user_ids=DEFAULT_TRAVELERS) -> DataFrame:
    t = Tables(spark, base_dir)
    return profile.traveler_history(_valid(t), t.destinations, user_ids)


def attach_destination_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return profile.attach_destination_names(_valid(t), t.destinations)


# Published factor model --------------------------------------------------------

def recommend_all_travelers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.recommend_all_lists(t.traveler_factors, t.destination_factors, k)


def flatten_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return recommend.flatten_recommendations(recommend_all_travelers(spark, base_dir, k))


def named_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.named_recommendations(flatten_recommendations(spark, base_dir, k), t.destinations)


def recommend_traveler_subset(spark: SparkSession, base_dir: str, user_ids=DEFAULT_TRAVELERS, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.recommend_subset(t.traveler_factors, t.destination_factors, user_ids, k)


def recommend_unseen(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.recommend_unseen(t.traveler_factors, t.destination_factors, t.ratings, k)


def similar_destinations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return recommend.similar_destinations(Tables(spark, base_dir).destination_factors, k)


def recommendation_coverage(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    pairs = recommend.recommend_all(t.traveler_factors, t.destination_factors, k)
    return recommend.recommendation_coverage(pairs, t.destination_factors, t.ratings)


def category_coverage_of_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """How the published model's top-k lists spread over destination categories."""
    t = Tables(spark, base_dir)
    pairs = recommend.recommend_all(t.traveler_factors, t.destination_factors, k)
    return recommend.category_coverage(pairs, t.destination_categories)


def cold_start_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Style-based suggestions for travelers the published model has no vector for."""
    t = Tables(spark, base_dir)
    return recommend.cold_start_recommendations(
        _valid(t), t.ratings, t.destinations, t.destination_categories, t.travelers, t.traveler_factors, k
    )


def popular_unseen_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.popular_unseen(_valid(t), t.ratings, t.destinations, k)


def personalized_plan(spark: SparkSession, base_dir: str, user_ids=DEFAULT_TRAVELERS, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.personalized_plan(
        _valid(t), t.ratings, t.destinations, t.traveler_factors, t.destination_factors, user_ids, k
    )


def refresh_recommendation_table(spark: SparkSession, base_dir: str, k: int = 5, table_root: str | None = None) -> DataFrame:
    """Write the serving table as a new version and make it current in one commit."""
    t = Tables(spark, base_dir)
    recs = recommend.refresh_recommendations(t.traveler_factors, t.destination_factors, t.ratings, t.destinations, k)
    table = VersionedTable(spark, table_root or f"{new_work_dir(spark, 'serving')}/recommendations")
    table.commit(recs)
    return table.read()


# Splits and evaluation ---------------------------------------------------------

def split_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.split_ratings(_valid(Tables(spark, base_dir)))


def three_way_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.split_ratings(_valid(Tables(spark, base_dir)), split.THREE_WAY)


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.split_summary(split.split_ratings(_valid(Tables(spark, base_dir))))


# Keyed tables and streams ------------------------------------------------------

def upsert_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    root = f"{new_work_dir(spark, 'current')}/ratings"
    return merges.upsert_ratings(spark, Tables(spark, base_dir).ratings, root)


def incremental_destination_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    root = f"{new_work_dir(spark, 'dest-stats')}/stats"
    return merges.incremental_destination_stats(spark, Tables(spark, base_dir).ratings, root)


def rating_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of all past states of the current ratings; any of them can be restored from it."""
    return stored(history.rating_versions(Tables(spark, base_dir).ratings), "rating-versions")


def _stream_settings(spark: SparkSession, label: str) -> streams.StreamSettings:
    root = new_work_dir(spark, label)
    return streams.StreamSettings(output_root=f"{root}/out", checkpoint_root=f"{root}/checkpoints")


def stream_ratings_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _stream_settings(spark, "stream-clean")
    streams.stream_clean_ratings(spark, table_path(base_dir, RATINGS), settings)
    return streams.clean_table(spark, settings)


def streaming_destination_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _stream_settings(spark, "stream-stats")
    streams.stream_destination_stats(spark, table_path(base_dir, RATINGS), settings)
    return streams.destination_stats_table(spark, settings)


def streaming_hourly_destination_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _stream_settings(spark, "stream-hourly")
    streams.stream_hourly_destination_counts(spark, table_path(base_dir, RATINGS), settings)
    return streams.hourly_counts_table(spark, settings)


# Sketches ----------------------------------------------------------------------

def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters(_valid(Tables(spark, base_dir)))


def approx_rating_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.rating_median(_valid(Tables(spark, base_dir)))


def approx_top_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_destinations(_valid(Tables(spark, base_dir)))


# Synthetic ratings -------------------------------------------------------------


# Tuning logs and models ----------------------------------------------------------

def rank_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuning.rank_trials(Tables(spark, base_dir).tuning_runs)


def select_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuning.select_model(Tables(spark, base_dir).tuning_runs)


def rmse_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return tuning.grade_trials(Tables(spark, base_dir).tuning_runs)


# Places, likes and model upkeep ----------------------------------------------------


def recommend_nearby_destinations(spark: SparkSession, base_dir: str, radius_km: float = 100.0, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend.nearby_recommendations(
        t.traveler_factors, t.destination_factors, t.ratings, t.destinations, t.destination_locations, radius_km, k
    )


def recommend_for_new_travelers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Derive and write vectors for travelers outside the published model, and recommend with them."""
    t = Tables(spark, base_dir)
    vectors = stored(fold_in.fold_in(_valid(t), t.traveler_factors, t.destination_factors), "new-traveler-factors")
    items = recommend.catalogue_items(t.destination_factors, t.destinations)
    rated = t.ratings.select("user_id", "dest_id").join(vectors.select("user_id"), "user_id", "left_semi")
    picks = top_k_pairs(vectors, items, k, exclude=rated, tie_decimals=9)
    return picks.join(t.destinations.select("dest_id", "name"), "dest_id").select("user_id", "rank", "dest_id", "name", "score")


def retrain_and_promote_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    store = ModelStore(spark, f"{new_work_dir(spark, 'models')}/factors")
    store.save(retrain.PUBLISHED, t.traveler_factors, t.destination_factors)
    store.serve(retrain.PUBLISHED)
    return retrain.retrain_and_promote(spark, t.ratings, store)


def build_training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training table of rating predictors: ratings beside what was known before each."""
    t = Tables(spark, base_dir)
    return stored(history.training_features(t.ratings, t.destination_categories), "training-features")


def fair_destination_scores(spark: SparkSession, base_dir: str, reg_param: float = 0.1) -> DataFrame:
    """Score destinations as if the same travelers had rated them all; write the travelers' deviations."""
    scores, travelers = fair_scores.fair_scores(_valid(Tables(spark, base_dir)), reg_param)
    travelers.write.parquet(f"{new_work_dir(spark, 'fair-scores')}/travelers")
    return scores


def also_liked_destinations(spark: SparkSession, base_dir: str, k: int = 5, min_both: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return co_likes.also_liked(recommend.liked_destinations(_valid(t), t.destinations), t.destinations, k, min_both)


def explain_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    served = refresh_recommendation_table(spark, base_dir, k)
    return recommend.explained(served, _valid(t), t.destination_factors, t.destinations)


def compare_recommenders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return list_quality.compare_recommenders(*_split(t), t.traveler_factors, t.destination_factors, k)


def erase_travelers(spark: SparkSession, base_dir: str, user_ids=DEFAULT_TRAVELERS) -> DataFrame:
    """Bring the tables under version control, then remove the travelers from each."""
    root = new_work_dir(spark, "erasure")
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in erasure.ERASED_FROM}
    for name, table in tables.items():
        table.commit(load_table(spark, base_dir, name))
    return erasure.erase_travelers(spark, tables, user_ids, request="deletion")
