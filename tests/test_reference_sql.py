"""Each job with an exact answer, compared with its reference SQL run by DuckDB."""

import pytest

from playrec.plans import cleaning, evaluation, events, listening, recommend
from playrec.plans import reference_sql as ref
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = {
    "parse_play_log": (cleaning.parse_play_log, ref.PARSE_PLAY_LOG),
    "play_log_rejects_report": (cleaning.play_log_rejects_report, ref.PLAY_LOG_REJECTS_REPORT),
    "clean_artist_catalog": (cleaning.clean_artist_catalog, ref.CLEAN_ARTIST_CATALOG),
    "parse_alias_lines": (cleaning.parse_alias_lines, ref.PARSE_ALIAS_LINES),
    "build_alias_map": (cleaning.build_alias_map, ref.BUILD_ALIAS_MAP),
    "alias_conflict_report": (cleaning.alias_conflict_report, ref.ALIAS_CONFLICT_REPORT),
    "canonicalize_plays": (cleaning.canonicalize_plays, ref.CANONICALIZE_PLAYS),
    "resolve_alias_chains": (cleaning.resolve_alias_chains, ref.RESOLVE_ALIAS_CHAINS),
    "canonicalize_plays_full_chain": (cleaning.canonicalize_plays_full_chain, ref.CANONICALIZE_PLAYS_FULL_CHAIN),
    "catalog_duplicate_ids": (cleaning.catalog_duplicate_ids, ref.CATALOG_DUPLICATE_IDS),
    "latest_artist_names": (cleaning.latest_artist_names, ref.LATEST_ARTIST_NAMES),
    "artist_listener_counts": (listening.artist_listener_counts, ref.ARTIST_LISTENER_COUNTS),
    "artist_play_totals": (listening.artist_play_totals, ref.ARTIST_PLAY_TOTALS),
    "top_artists_by_listeners": (listening.top_artists_by_listeners, ref.TOP_ARTISTS_BY_LISTENERS),
    "listener_activity_profile": (listening.listener_activity_profile, ref.LISTENER_ACTIVITY_PROFILE),
    "play_count_distribution": (listening.play_count_distribution, ref.PLAY_COUNT_DISTRIBUTION),
    "orphan_artist_plays": (listening.orphan_artist_plays, ref.ORPHAN_ARTIST_PLAYS),
    "user_distinct_artists": (listening.user_distinct_artists, ref.USER_DISTINCT_ARTISTS),
    "named_listening_history": (listening.named_listening_history, ref.NAMED_LISTENING_HISTORY),
    "listener_artist_history": (listening.listener_artist_history, ref.LISTENER_ARTIST_HISTORY),
    "popularity_top5_named": (listening.popularity_top5_named, ref.POPULARITY_TOP5_NAMED),
    "holdout_split": (evaluation.holdout_split, ref.HOLDOUT_SPLIT),
    "holdout_split_summary": (evaluation.holdout_split_summary, ref.HOLDOUT_SPLIT_SUMMARY),
    "item_universe_index": (evaluation.item_universe_index, ref.ITEM_UNIVERSE_INDEX),
    "user_holdout_positives": (evaluation.user_holdout_positives, ref.USER_HOLDOUT_POSITIVES),
    "cold_start_holdout_coverage": (evaluation.cold_start_holdout_coverage, ref.COLD_START_HOLDOUT_COVERAGE),
    "sample_negative_items": (evaluation.sample_negative_items, ref.SAMPLE_NEGATIVE_ITEMS),
    "negative_sample_shortfall": (evaluation.negative_sample_shortfall, ref.NEGATIVE_SAMPLE_SHORTFALL),
    "score_pairs_by_popularity": (evaluation.score_pairs_by_popularity, ref.SCORE_PAIRS_BY_POPULARITY),
    "per_user_popularity_auc": (evaluation.per_user_popularity_auc, ref.PER_USER_POPULARITY_AUC),
    "popularity_holdout_auc": (evaluation.popularity_holdout_auc, ref.POPULARITY_HOLDOUT_AUC),
    "sampled_auc_fixed_scorer": (evaluation.sampled_auc_fixed_scorer, ref.SAMPLED_AUC_FIXED_SCORER),
    "decode_user_clicks": (events.decode_user_clicks, ref.DECODE_USER_CLICKS),
    "decode_business_clicks": (events.decode_business_clicks, ref.DECODE_BUSINESS_CLICKS),
    "click_payload_rejects": (events.click_payload_rejects, ref.CLICK_PAYLOAD_REJECTS),
    "late_click_report": (events.late_click_report, ref.LATE_CLICK_REPORT),
    "topic_partition_throughput_hourly": (events.topic_partition_throughput_hourly, ref.TOPIC_PARTITION_THROUGHPUT_HOURLY),
    "business_clicks_by_os_hour": (events.business_clicks_by_os_hour, ref.BUSINESS_CLICKS_BY_OS_HOUR),
    "run_click_ingestion": (events.run_click_ingestion, ref.RUN_CLICK_INGESTION),
    "ingest_user_clicks": (events.ingest_user_clicks, ref.INGEST_USER_CLICKS),
    "ingest_business_clicks": (events.ingest_business_clicks, ref.INGEST_BUSINESS_CLICKS),
    "read_click_collections": (events.read_click_collections, ref.READ_CLICK_COLLECTIONS),
    "dedupe_resent_clicks": (events.dedupe_resent_clicks, ref.DEDUPE_RESENT_CLICKS),
    "user_clicks_by_os_window": (events.user_clicks_by_os_window, ref.USER_CLICKS_BY_OS_WINDOW),
    "uid_click_totals": (events.uid_click_totals, ref.UID_CLICK_TOTALS),
    "click_sessions": (events.click_sessions, ref.CLICK_SESSIONS),
    "export_restore_collections": (events.export_restore_collections, ref.RUN_CLICK_INGESTION),
    "suggest_artist_aliases": (recommend.suggest_artist_aliases, ref.SUGGEST_ARTIST_ALIASES),
    "misspelt_artist_names": (cleaning.misspelt_artist_names, ref.MISSPELT_ARTIST_NAMES),
    "artists_heard_together": (listening.artists_heard_together, ref.ARTISTS_HEARD_TOGETHER),
    "outbox_round_trip": (events.outbox_round_trip, ref.OUTBOX_ROUND_TRIP),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    df = job(spark, where)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(where), sql, df.columns)
    assert len(got) == len(want)
    assert got == want
