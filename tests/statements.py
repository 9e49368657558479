"""Map each query that has an exact result to its reference SQL."""

from modelkeel.plans import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    feature_store,
    feature_store_sql,
    gates,
    gates_sql,
    outbound,
    outbound_sql,
    preparation,
    preparation_sql,
    registry,
    registry_sql,
    releases,
    releases_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    telemetry,
    telemetry_sql,
)

REFERENCE_SQL = {
    preparation.ingest_split_job: preparation_sql.SPLIT_EXAMPLES,
    preparation.split_audit: preparation_sql.SPLIT_AUDIT,
    preparation.csv_validate: preparation_sql.CSV_VERDICTS,
    preparation.preprocess_job: preparation_sql.PROCESSED_EXAMPLES,
    preparation.scale_fit: preparation_sql.FITTED_SCALER,
    preparation.scale_apply: preparation_sql.SCALED_BATCHES,
    preparation.scale_refit_running: preparation_sql.RUNNING_SCALER,
    preparation.assemble_vectors: preparation_sql.INPUT_VECTORS,
    preparation.unpivot_features: preparation_sql.FEATURE_VALUES,
    feature_store.feature_materialize_job: feature_store_sql.SERVING_FEATURES,
    feature_store.feature_offline_store: feature_store_sql.FEATURE_HISTORY,
    feature_store.feature_asof_join: feature_store_sql.POINT_IN_TIME_FEATURES,
    feature_store.feature_freshness: feature_store_sql.LOOKUP_FRESHNESS,
    drift.psi_cuts: drift_sql.DECILE_CUTS,
    drift.psi_histogram: drift_sql.DECILE_HISTOGRAM,
    drift.drift_psi: drift_sql.STABILITY_INDEX,
    drift.drift_psi_open_ended: drift_sql.OPEN_ENDED_STABILITY_INDEX,
    drift.drift_ks: drift_sql.KS_STATISTICS,
    drift.drift_monitor_job: drift_sql.BATCH_VERDICTS,
    drift.drift_csv_job: drift_sql.FILE_VERDICTS,
    drift.drift_report: drift_sql.COLUMN_REPORT,
    drift.drift_shift_backtest: drift_sql.SHIFT_BACKTEST,
    drift.drift_request_features: drift_sql.SERVING_SKEW,
    drift.drift_prediction_scores: drift_sql.DAILY_SCORE_DRIFT,
    drift.drift_history: drift_sql.GAUGE_HISTORY,
    drift.batch_profile: drift_sql.BATCH_PROFILE,
    scoring.score_validate: scoring_sql.REQUEST_STATUSES,
    scoring.score_parse: scoring_sql.REQUEST_INSTANCES,
    scoring.score_batch: scoring_sql.BATCH_SCORES,
    scoring.score_shadow_compare: scoring_sql.SHADOW_COMPARISON,
    scoring.traffic_split: scoring_sql.ASSIGNED_ROUTES,
    scoring.traffic_share_audit: scoring_sql.SHARE_AUDIT,
    scoring.traffic_config_job: scoring_sql.TRAFFIC_SETTINGS,
    evaluation.evaluate_job: evaluation_sql.VERSION_METRICS,
    evaluation.eval_auc: evaluation_sql.POPULATION_AUC,
    evaluation.eval_logloss: evaluation_sql.DAILY_LOG_LOSS,
    evaluation.eval_roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.eval_threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.eval_canary_vs_primary: evaluation_sql.ROUTE_COMPARISON,
    telemetry.request_rate: telemetry_sql.REQUEST_RATE,
    telemetry.traffic_share: telemetry_sql.TRAFFIC_SHARE,
    telemetry.error_rate: telemetry_sql.ERROR_RATE,
    telemetry.latency_quantiles: telemetry_sql.EXACT_LATENCY,
    telemetry.latency_bucket_quantiles: telemetry_sql.BUCKETED_LATENCY,
    telemetry.request_rollup: telemetry_sql.FLEET_ROLLUP,
    telemetry.counter_rate: telemetry_sql.COUNTER_RATE,
    telemetry.scraped_latency_quantiles: telemetry_sql.SCRAPED_LATENCY,
    telemetry.gauge_latest: telemetry_sql.LATEST_GAUGES,
    telemetry.dashboard_refresh_job: telemetry_sql.DASHBOARD_TILES,
    gates.gate_promote: gates_sql.PROMOTION_GATE,
    gates.gate_rollback: gates_sql.ROLLBACK_GATE,
    gates.gate_stable: gates_sql.STABILITY_CHECKS,
    gates.gate_from_counters: gates_sql.COUNTER_GATES,
    registry.version_next: registry_sql.NEXT_VERSIONS,
    registry.registry_merge: registry_sql.CURRENT_VERSIONS,
    registry.stage_metrics: registry_sql.STAGE_METRICS,
    registry.stage_history: registry_sql.STAGE_INTERVALS,
    registry.requests_by_version: registry_sql.REQUESTS_BY_VERSION,
    runs.experiment_report_job: runs_sql.LATEST_RUNS,
    runs.run_compare: runs_sql.RUN_DIFFERENCES,
    runs.run_param_summary: runs_sql.ARCHITECTURE_SUMMARY,
    runs.retrain_lineage: runs_sql.RETRAIN_LINEAGE,
    runs.inference_run_log: runs_sql.INFERENCE_RUNS,
    releases.promote_canary_job: releases_sql.PROMOTIONS,
    releases.rollback_job: releases_sql.ROLLBACKS,
    releases.auto_promote_job: releases_sql.PROMOTION_DECISIONS,
    releases.auto_rollback_job: releases_sql.ROLLBACK_DECISIONS,
    releases.canary_rollout_job: releases_sql.ROLLOUTS,
    outbound.model_cards: outbound_sql.MODEL_CARDS,
    outbound.serving_gauges: outbound_sql.SERVING_GAUGES,
    outbound.notification_feed: outbound_sql.NOTIFICATIONS,
    streams.serve_requests_job: streams_sql.SERVED_PREDICTIONS,
    streams.metrics_export_job: streams_sql.EXPORTED_SERIES,
    streams.stream_request_ingest: streams_sql.INGESTED_REQUESTS,
    streams.stream_request_rate: streams_sql.LIVE_REQUEST_RATE,
    streams.stream_rollback_alerts: streams_sql.ROLLBACK_ALERTS,
    streams.stream_drift: drift_sql.FEATURE_SCORES,
    streams.stream_counter_increase: streams_sql.COUNTER_TOTALS,
    streams.stream_eval_metrics: streams_sql.DAILY_CONFUSION,
}
