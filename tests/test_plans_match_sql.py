"""Tests that every plan with an exact result matches its reference SQL query."""

import pytest

from motionlake.plans import (
    basics,
    basics_sql,
    history,
    history_sql,
    landing,
    landing_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    topics,
    topics_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_PLAN = {
    landing.activity_counts: landing_sql.ACTIVITY_COUNTS,
    landing.stairs_readings: landing_sql.STAIRS_READINGS,
    landing.model_activity_cube: landing_sql.MODEL_ACTIVITY_CUBE,
    landing.live_vs_history: landing_sql.LIVE_VS_HISTORY,
    landing.activity_counts_ongoing: landing_sql.ACTIVITY_COUNTS_ONGOING,
    landing.activity_counts_once: landing_sql.ACTIVITY_COUNTS_ONCE,
    landing.activity_count_snapshots: landing_sql.ACTIVITY_COUNT_SNAPSHOTS,
    landing.file_intake_log: landing_sql.FILE_INTAKE_LOG,
    landing.activity_monitor_app: landing_sql.ACTIVITY_MONITOR_APP,
    landing.landing_batch_scan: landing_sql.LANDING_BATCH_SCAN,
    landing.landing_schema_infer: landing_sql.LANDING_SCHEMA_INFER,
    landing.landing_validation: landing_sql.LANDING_VALIDATION,
    landing.landing_manifest_audit: landing_sql.LANDING_MANIFEST_AUDIT,
    landing.inferred_schema_cube: landing_sql.INFERRED_SCHEMA_CUBE,
    landing.committed_folder_sync: landing_sql.COMMITTED_FOLDER_SYNC,
    topics.topic_group_commit: topics_sql.TOPIC_GROUP_COMMIT,
    topics.feeds_to_daily_report: topics_sql.FEEDS_TO_DAILY_REPORT,
    topics.files_to_topic: topics_sql.FILES_TO_TOPIC,
    topics.files_to_summary: topics_sql.FILES_TO_SUMMARY,
    topics.topic_to_summary: topics_sql.TOPIC_TO_SUMMARY,
    topics.topic_group_resume: topics_sql.TOPIC_GROUP_RESUME,
    topics.topic_to_readings: topics_sql.TOPIC_TO_READINGS,
    topics.topic_activity_cube: topics_sql.TOPIC_ACTIVITY_CUBE,
    topics.stairs_topic_relay: topics_sql.STAIRS_TOPIC_RELAY,
    topics.merged_feed_counts: topics_sql.MERGED_FEED_COUNTS,
    topics.delivery_report: topics_sql.DELIVERY_REPORT,
    topics.payload_schema_drift: topics_sql.PAYLOAD_SCHEMA_DRIFT,
    topics.publish_reconciliation: topics_sql.PUBLISH_RECONCILIATION,
    topics.topic_partition_audit: topics_sql.TOPIC_PARTITION_AUDIT,
    topics.consumer_group_lag: topics_sql.CONSUMER_GROUP_LAG,
    topics.publish_deadline_alerts: topics_sql.PUBLISH_DEADLINE_ALERTS,
    history.historical_means: history_sql.HISTORICAL_MEANS,
    history.clipped_baseline: history_sql.CLIPPED_BASELINE,
    history.model_distribution_shift: history_sql.MODEL_DISTRIBUTION_SHIFT,
    history.readings_profile: history_sql.READINGS_PROFILE,
    history.history_daily_archive: history_sql.HISTORY_DAILY_ARCHIVE,
    history.latest_readings_preview: history_sql.LATEST_READINGS_PREVIEW,
    history.user_activity_mix: history_sql.USER_ACTIVITY_MIX,
    history.top_stairs_users: history_sql.TOP_STAIRS_USERS,
    history.activity_bouts: history_sql.ACTIVITY_BOUTS,
    history.activity_transitions: history_sql.ACTIVITY_TRANSITIONS,
    history.daily_activity_time: history_sql.DAILY_ACTIVITY_TIME,
    history.step_counts: history_sql.STEP_COUNTS,
    history.daily_intensity: history_sql.DAILY_INTENSITY,
    history.step_cadence: history_sql.STEP_CADENCE,
    history.label_corrections: history_sql.LABEL_CORRECTIONS,
    history.label_gap_fill: history_sql.LABEL_GAP_FILL,
    history.arrival_delay_percentiles: history_sql.ARRIVAL_DELAY_PERCENTILES,
    history.arrival_disorder: history_sql.ARRIVAL_DISORDER,
    history.device_clock_drift: history_sql.DEVICE_CLOCK_DRIFT,
    history.device_sampling_health: history_sql.DEVICE_SAMPLING_HEALTH,
    history.stuck_sensor_runs: history_sql.STUCK_SENSOR_RUNS,
    history.device_calibration: history_sql.DEVICE_CALIBRATION,
    history.shared_device_groups: history_sql.SHARED_DEVICE_GROUPS,
    history.motion_window_stats: history_sql.MOTION_WINDOW_STATS,
    history.resampled_signal: history_sql.RESAMPLED_SIGNAL,
    history.paired_device_alignment: history_sql.PAIRED_DEVICE_ALIGNMENT,
    history.bout_fault_overlaps: history_sql.BOUT_FAULT_OVERLAPS,
    history.clean_bout_stretches: history_sql.CLEAN_BOUT_STRETCHES,
    history.recording_load: history_sql.RECORDING_LOAD,
    history.feed_repeats_of_history: history_sql.FEED_REPEATS_OF_HISTORY,
    history.feed_additions_to_history: history_sql.FEED_ADDITIONS_TO_HISTORY,
    history.activity_spectrum: history_sql.ACTIVITY_SPECTRUM,
    history.curated_history: history_sql.CURATED_HISTORY,
    learning.motion_clusters: learning_sql.MOTION_CLUSTERS,
    live.sql_over_live_results: live_sql.LEADING_MODELS,
    live.live_vs_history_subtotals: live_sql.LIVE_VS_HISTORY_SUBTOTALS,
    live.live_drift_alerts: live_sql.LIVE_DRIFT_ALERTS,
    live.live_outlier_readings: live_sql.LIVE_OUTLIER_READINGS,
    live.baseline_refresh: live_sql.BASELINE_REFRESH,
    live.history_upsert: live_sql.HISTORY_UPSERT,
    live.stream_dedup: live_sql.STREAM_DEDUP,
    live.windowed_activity_counts: live_sql.WINDOWED_ACTIVITY_COUNTS,
    live.sliding_model_means: live_sql.SLIDING_MODEL_MEANS,
    live.device_sessions: live_sql.DEVICE_SESSIONS,
    live.device_latest_state: live_sql.DEVICE_LATEST_STATE,
    live.live_activity_changes: live_sql.LIVE_ACTIVITY_CHANGES,
    live.cross_device_label_conflicts: live_sql.CROSS_DEVICE_LABEL_CONFLICTS,
    live.live_fall_alerts: live_sql.LIVE_FALL_ALERTS,
    live.sealed_wear_time: live_sql.SEALED_WEAR_TIME,
    live.live_device_outages: live_sql.LIVE_DEVICE_OUTAGES,
    basics.json_batch_scan: basics_sql.LANDED_READINGS,
    basics.json_schema_infer: basics_sql.INFERRED_COLUMNS,
    basics.json_file_stream: basics_sql.LANDED_READINGS,
    basics.json_glob_scan: basics_sql.DATA_FILE_READINGS,
    basics.json_skip_malformed: basics_sql.WELL_FORMED_READINGS,
    basics.topic_replay: basics_sql.PARTITION_RANGES,
    basics.sql_over_results: basics_sql.LIVE_COUNTS,
    basics.memory_sink_complete: basics_sql.LIVE_CLASS_COUNTS,
    basics.named_sink_append: basics_sql.LIVE_STAIRS,
    basics.console_sink: basics_sql.PRINTED_LIVE_COUNTS,
    basics.topic_publish: basics_sql.LIVE_READINGS,
    basics.derive_flag: basics_sql.FLAGGED_READINGS,
    basics.filter_flag: basics_sql.READINGS_ON_STAIRS,
    basics.filter_not_null: basics_sql.READINGS_WITH_LABEL,
    basics.select_columns: basics_sql.SELECTED_COLUMNS,
    basics.drop_columns: basics_sql.MEASURES_ONLY,
    basics.drop_aggregates: basics_sql.HISTORY_CUBE,
    basics.message_summary: basics_sql.MESSAGE_SUMMARY,
    basics.stream_static_join: basics_sql.LIVE_BESIDE_HISTORY,
    basics.running_count: basics_sql.LIVE_COUNTS,
    basics.running_cube_means: basics_sql.LIVE_CUBE,
    basics.preview: basics_sql.OLDEST_READINGS,
    basics.label_like: basics_sql.LABEL_MATCHES,
    basics.decode_records: basics_sql.DECODED_MESSAGES,
    basics.extract_fields: basics_sql.EXTRACTED_FIELDS,
    basics.trigger_default: landing_sql.ACTIVITY_COUNTS,
    basics.trigger_once: basics_sql.TWICE_SCHEDULED_COUNTS,
    basics.file_rate_limit: basics_sql.BATCH_SIZES,
    basics.checkpoint_resume: landing_sql.STAIRS_READINGS,
    basics.concurrent_queries: basics_sql.CONCURRENT_RESULT_SIZES,
    basics.result_snapshots: basics_sql.COUNTS_AFTER_EACH_BATCH,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
class TestPlansMatchTheirDefinitions:
    def test_on_the_recorded_dataset(self, spark, recorded_dir, plan):
        assert_matches_sql(plan(spark, recorded_dir), SQL_BY_PLAN[plan], recorded_dir)

    def test_on_the_edge_case_dataset(self, spark, awkward_dir, plan):
        assert_matches_sql(plan(spark, awkward_dir), SQL_BY_PLAN[plan], awkward_dir)
