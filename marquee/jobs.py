"""Every job by name, each a function of (spark, data_dir) over the landed tables.

The command line and the tests use this catalogue.
"""

from __future__ import annotations

from marquee.plans import (
    approx, audits, backfill, bronze, catalogue, forecast, gold, history, levels, reach, refresh, reports, silver, title_matching, trajectories, trends)
from marquee.streaming import jobs as streams

JOBS = {
    "trending_pages_flatten": bronze.build_trending_pages_flatten,
    "detail_worklist": bronze.build_detail_worklist,
    "detail_responses_attach": bronze.build_detail_responses_attach,
    "title_basics_scan": bronze.build_title_basics_scan,
    "title_ratings_scan": bronze.build_title_ratings_scan,
    "bronze_trending": bronze.build_bronze_trending,
    "bronze_details": bronze.build_bronze_details,
    "bronze_basics": bronze.build_bronze_basics,
    "bronze_ratings": bronze.build_bronze_ratings,
    "bronze_duplicate_audit": bronze.build_bronze_duplicate_audit,
    "detail_status_counts": audits.build_detail_status_counts,
    "detail_fetch_gaps": audits.build_detail_fetch_gaps,
    "fetch_page_audit": audits.build_fetch_page_audit,
    "landed_payload_quarantine": audits.build_landed_payload_quarantine,
    "media_type_collisions": silver.build_media_type_collisions,
    "latest_trending": silver.build_latest_trending,
    "latest_details": silver.build_latest_details,
    "latest_ratings": silver.build_latest_ratings,
    "rating_drift": silver.build_rating_drift,
    "genre_names": silver.build_genre_names,
    "network_names": silver.build_network_names,
    "release_year": silver.build_release_year,
    "silver_titles": silver.build_silver_titles,
    "silver_coverage": silver.build_silver_coverage,
    "namesake_titles": silver.build_namesake_titles,
    "trending_tracker": gold.build_trending_tracker,
    "genre_performance": gold.build_genre_performance,
    "network_scorecard": gold.build_network_scorecard,
    "content_velocity": gold.build_content_velocity,
    "catalog_engagement": gold.build_catalog_engagement,
    "gold_summary": gold.build_gold_summary,
    "trend_direction_counts": gold.build_trend_direction_counts,
    "daily_popularity_rank": gold.build_daily_popularity_rank,
    "trending_streaks": gold.build_trending_streaks,
    "title_trend_summary": gold.build_title_trend_summary,
    "snapshot_replace": history.build_snapshot_replace,
    "history_restore": history.build_history_restore,
    "history_merge_export": history.build_history_merge_export,
    "key_violations": history.build_key_violations,
    "daily_refresh": refresh.build_daily_refresh,
    "resume_refresh": refresh.build_resume_refresh,
    "stale_gold_dates": history.build_stale_gold_dates,
    "missing_snapshot_dates": history.build_missing_snapshot_dates,
    "title_basics_join": catalogue.build_title_basics_join,
    "imdb_link_repair": catalogue.build_imdb_link_repair,
    "genre_trend_by_week": trends.build_genre_trend_by_week,
    "title_versions": trends.build_title_versions,
    "archive_restatement": trends.build_archive_restatement,
    "popularity_forecast": forecast.build_popularity_forecast,
    "ratings_as_of": backfill.build_ratings_as_of,
    "fuzzy_title_links": title_matching.build_fuzzy_title_links,
    "distinct_titles_by_range": reach.build_distinct_titles_by_range,
    "popularity_breakpoints": levels.build_popularity_breakpoints,
    "similar_trajectories": trajectories.build_similar_trajectories,
    "catalog_reach": catalogue.build_catalog_reach,
    "trending_survival": trends.build_trending_survival,
    "metric_rollup": trends.build_metric_rollup,
    "snapshot_slice": reports.build_snapshot_slice,
    "refresh_status": reports.build_refresh_status,
    "available_dates": reports.build_available_dates,
    "trending_leaderboard": reports.build_trending_leaderboard,
    "top_title_trend": reports.build_top_title_trend,
    "genre_ranking": reports.build_genre_ranking,
    "genre_scatter": reports.build_genre_scatter,
    "network_ranking": reports.build_network_ranking,
    "network_scatter": reports.build_network_scatter,
    "velocity_climbers": reports.build_velocity_climbers,
    "velocity_faders": reports.build_velocity_faders,
    "velocity_label_counts": reports.build_velocity_label_counts,
    "decade_report": reports.build_decade_report,
    "decade_rating_view": reports.build_decade_rating_view,
    "approx_distinct_titles": approx.build_approx_distinct_titles,
    "approx_popularity_quantiles": approx.build_approx_popularity_quantiles,
    "trending_stream_bronze": streams.build_trending_stream_bronze,
    "trending_stream_tracker": streams.build_trending_stream_tracker,
    "details_stream_bronze": streams.build_details_stream_bronze,
    "ingest_day_counts_stream": streams.build_ingest_day_counts_stream,
}
