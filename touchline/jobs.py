"""Registry of CLI jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from touchline.ingest import inference, loads, validation
from touchline.models import jobs as models
from touchline.plans import (
    builds,
    maintenance,
    master_history,
    migration,
    refresh,
    repairs,
    trials,
)
from touchline.profiling import columns, distributions, files, relations, rows, sketches
from touchline.quality import audits, consistency, deliveries, freshness, suite
from touchline.reports import form, performance, standings, transfers, valuations
from touchline.scouting import classifiers, networks, prices, ratings, shortlist, styles
from touchline.streaming import appearances, landing, matching
from touchline.streaming import valuations as live_valuations

_JOBS = (
    # Landing files to raw tables
    inference.infer_landing_schemas,
    inference.reload_with_inferred_schema,
    inference.reload_named_tables,
    loads.load_landing_zone,
    loads.load_appearance_files,
    loads.reload_table,
    loads.upsert_players_from_landing,
    validation.landing_bad_records,
    validation.check_landing_contracts,
    # Individual models
    models.stg_appearances,
    models.stg_games,
    models.stg_players,
    models.stg_clubs,
    models.stg_competitions,
    models.stg_transfers,
    models.stg_player_valuations,
    models.int_players,
    models.int_clubs,
    models.int_competitions,
    models.int_player_appearances,
    models.int_player_transfers,
    models.dim_players,
    models.dim_clubs,
    models.dim_competitions,
    models.fct_player_performance,
    models.fct_player_transfers,
    # Building and maintaining the warehouse
    builds.build_warehouse,
    builds.keep_warehouse_current,
    builds.publish_warehouse_catalog,
    builds.build_with_test_gates,
    builds.query_warehouse,
    trials.rebuild_changed_models,
    trials.diff_changed_models,
    maintenance.incremental_player_appearances,
    maintenance.merge_valuations,
    maintenance.merge_with_new_column,
    maintenance.player_club_history,
    master_history.player_master_history,
    migration.migrate_raw_tables,
    migration.retire_namespace,
    refresh.refresh_from_landing,
    repairs.repair_late_games,
    repairs.repair_warehouse_games,
    repairs.performance_fact_changes,
    # Data quality
    audits.duplicate_keys,
    audits.orphan_references,
    audits.unaccepted_values,
    audits.quarantine_appearances,
    audits.appearance_loss_audit,
    audits.reconcile_game_goals,
    consistency.reconcile_appearance_games,
    consistency.transfer_chain_breaks,
    consistency.valuation_spikes,
    deliveries.source_load_history,
    deliveries.appearance_corrections,
    freshness.check_source_freshness,
    suite.check_source_layer,
    suite.check_staging_layer,
    suite.check_gold_layer,
    suite.run_quality_suite,
    suite.check_stored_warehouse,
    suite.store_test_failures,
    # Profiling
    columns.profile_columns,
    columns.profile_numeric,
    columns.profile_text,
    columns.profile_top_values,
    columns.profile_alerts,
    distributions.profile_quantiles,
    distributions.profile_histograms,
    distributions.profile_load_drift,
    files.profile_landing_files,
    relations.profile_correlations,
    relations.profile_category_association,
    rows.profile_tables,
    rows.profile_missing_patterns,
    rows.profile_duplicate_rows,
    sketches.approx_column_distincts,
    sketches.approx_frequent_keys,
    sketches.approx_value_quantiles,
    sketches.approx_players_rollup,
    # Reports
    form.player_rolling_form,
    form.scoring_streaks,
    performance.compare_player_seasons,
    performance.player_career_rollup,
    performance.top_scorers,
    performance.position_percentiles,
    performance.player_dashboard,
    performance.performance_by_club_played,
    performance.age_curve,
    standings.league_standings,
    transfers.transfer_history,
    transfers.resale_profit,
    transfers.fee_vs_market_value,
    transfers.transfer_calendar,
    transfers.transfers_by_season,
    transfers.club_transfer_balance,
    valuations.valuation_changes,
    valuations.valuation_at_appearance,
    valuations.transfer_impact,
    valuations.squad_value_by_month,
    # Streaming
    appearances.stream_upsert_appearances,
    appearances.stream_player_totals,
    appearances.stream_weekly_activity,
    appearances.stream_load_quality,
    landing.stream_ingest_valuations,
    matching.stream_match_appearances,
    live_valuations.stream_current_valuations,
    # Scouting
    classifiers.predict_game_outcome,
    classifiers.impute_player_position,
    networks.transfer_network_rank,
    networks.teammate_groups,
    prices.predict_market_value,
    prices.predict_transfer_fee,
    ratings.club_strength_ratings,
    ratings.player_plus_minus,
    shortlist.transfer_target_shortlist,
    styles.similar_players,
    styles.player_style_clusters,
)

JOBS = {job.__name__: job for job in _JOBS}
