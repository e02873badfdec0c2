"""DuckDB SQL that states what some jobs return, over the input tables as views.

Each statement is an independent formulation (DuckDB's JSON reader, ASOF join,
window functions) that the tests compare the Spark jobs with.
"""

from __future__ import annotations

from ringtide.plans import chat, lateness, missed_keys, sensors, sharding, topic, trending


def reference_sql() -> dict[str, str]:
    return {
        "chat_decode": chat.CHAT_DECODE_SQL,
        "chat_dedup": chat.CHAT_DEDUP_SQL,
        "chat_strict_check": chat.CHAT_STRICT_CHECK_SQL,
        "sink_reconcile": trending.SINK_RECONCILE_SQL,
        "trending_question_answers": trending.TRENDING_QUESTION_ANSWERS_SQL,
        "trending_corrections": lateness.TRENDING_CORRECTIONS_SQL,
        "shard_moves_bytes": sharding.SHARD_MOVES_BYTES_SQL,
        "shard_lookup_replay": missed_keys.SHARD_LOOKUP_REPLAY_SQL,
        "shard_misplaced_rows": missed_keys.SHARD_MISPLACED_ROWS_SQL,
        "shard_key_variants": missed_keys.SHARD_KEY_VARIANTS_SQL,
        "sensor_hourly_temperature": sensors.SENSOR_HOURLY_TEMPERATURE_SQL,
        "unanswered_questions": chat.UNANSWERED_QUESTIONS_SQL,
        "lookup_hotspots": missed_keys.LOOKUP_HOTSPOTS_SQL,
        "node_failure_plan": sharding.NODE_FAILURE_PLAN_SQL,
        "chat_rejects": chat.CHAT_REJECTS_SQL,
        "chat_packed_repair": chat.CHAT_PACKED_REPAIR_SQL,
        "chat_publish": chat.CHAT_PUBLISH_SQL,
        "legacy_chat_decode": chat.LEGACY_CHAT_DECODE_SQL,
        "legacy_chat_rejects": chat.LEGACY_CHAT_REJECTS_SQL,
        "legacy_chat_migrate": chat.LEGACY_CHAT_MIGRATE_SQL,
        "trending_report": trending.TRENDING_REPORT_SQL,
        "trending_all_sources": trending.TRENDING_ALL_SOURCES_SQL,
        "trending_jdbc": trending.TRENDING_JDBC_SQL,
        "late_drops": lateness.LATE_DROPS_SQL,
        "watermark_delay_choice": lateness.WATERMARK_DELAY_CHOICE_SQL,
        "sensor_late_rows": lateness.SENSOR_LATE_ROWS_SQL,
        "trending_topn_stream": lateness.STREAM_TOPN_SQL,
        "trending_restart": lateness.STREAM_TOPN_SQL,
        "sliding_counts_stream": lateness.STREAM_COUNTS_SQL,
        "trending_report_stream": lateness.STREAM_REPORT_SQL,
        "trending_jdbc_stream": lateness.STREAM_JDBC_SQL,
        "trending_resume_group": lateness.RESUME_GROUP_TOPN_SQL,
        "sensor_watermark": lateness.SENSOR_WATERMARK_SQL,
        "chat_ingest_stream": chat.CHAT_DECODE_SQL,
        "chat_publish_stream": chat.CHAT_PUBLISH_SQL,
        "topic_audit_stream": topic.TOPIC_AUDIT_SQL,
        "topic_audit_history": topic.TOPIC_AUDIT_HISTORY_SQL,
        "legacy_ingest_stream": chat.LEGACY_CHAT_DECODE_SQL,
        "shard_store_stream": missed_keys.SHARD_STORE_SQL,
        "shard_export": sharding.SHARD_EXPORT_SQL,
        "trending_rank_changes": trending.TRENDING_RANK_CHANGES_SQL,
        "chat_filter": trending.CHAT_FILTER_SQL,
        "quarantine_rates": chat.QUARANTINE_RATES_SQL,
        "sensor_fault_readings": sensors.SENSOR_FAULT_READINGS_SQL,
        "topic_audit": topic.TOPIC_AUDIT_SQL,
        "consumer_lag": topic.CONSUMER_LAG_SQL,
        "consumer_resume": topic.CONSUMER_RESUME_SQL,
        "trending_topn": trending.TRENDING_TOPN_SQL,
        "trending_top3": trending.TRENDING_TOP3_SQL,
        "trending_topn_hourly": trending.TRENDING_TOPN_HOURLY_SQL,
        "trending_topn_by_question": trending.TRENDING_TOPN_BY_QUESTION_SQL,
        "sliding_counts": trending.SLIDING_COUNTS_SQL,
        "sensor_minute_counts": sensors.SENSOR_MINUTE_COUNTS_SQL,
        "ring_build_md5": sharding.RING_BUILD_MD5_SQL,
        "key_tokens_md5": sharding.KEY_TOKENS_MD5_SQL,
        "shard_assign_md5": sharding.SHARD_ASSIGN_MD5_SQL,
        "shard_load_md5": sharding.SHARD_LOAD_MD5_SQL,
        "ring_build_murmur": sharding.RING_BUILD_MURMUR_SQL,
        "key_tokens_murmur": sharding.KEY_TOKENS_MURMUR_SQL,
        "shard_assign_murmur": sharding.SHARD_ASSIGN_MURMUR_SQL,
        "shard_load": sharding.SHARD_LOAD_SQL,
        "shard_assign_messages": sharding.SHARD_ASSIGN_MESSAGES_SQL,
        "shard_load_messages": sharding.SHARD_LOAD_MESSAGES_SQL,
        "ring_collisions_plain": sharding.RING_COLLISIONS_PLAIN_SQL,
        "ring_ownership_share": sharding.RING_OWNERSHIP_SHARE_SQL,
        "ring_apply_changes": sharding.RING_APPLY_CHANGES_SQL,
        "shard_moves_per_change": sharding.SHARD_MOVES_PER_CHANGE_SQL,
        "shard_move_matrix": sharding.SHARD_MOVE_MATRIX_SQL,
        "shard_load_final": sharding.SHARD_LOAD_FINAL_SQL,
        "shard_moves_add": sharding.SHARD_MOVES_ADD_SQL,
        "shard_moves_remove": sharding.SHARD_MOVES_REMOVE_SQL,
        "shard_moves_add_md5": sharding.SHARD_MOVES_ADD_MD5_SQL,
        "shard_moves_remove_md5": sharding.SHARD_MOVES_REMOVE_MD5_SQL,
    }
