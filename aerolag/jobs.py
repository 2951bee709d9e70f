"""Job catalog. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from aerolag.plans.airports.imports import airport_directory_import, airport_file_import
from aerolag.plans.airports.integrity import airport_reference_check
from aerolag.plans.airports.updates import airport_city_update, airport_country_backfill
from aerolag.plans.airports.validation import airport_upload_validation
from aerolag.plans.features.history import (
    network_stress_features,
    time_aware_target_encoding,
)
from aerolag.plans.features.matrix import (
    feature_imputation_report,
    model_feature_matrix,
)
from aerolag.plans.features.ordinal import ordinal_encoding
from aerolag.plans.features.routes import route_frequency
from aerolag.plans.features.skew import training_serving_skew
from aerolag.plans.features.smoothing import (
    delay_smoothing_fit,
    smoothing_strength_search,
)
from aerolag.plans.features.target_encoding import (
    target_encoding_apply,
    target_encoding_fit,
)
from aerolag.plans.flights.airline_codes import (
    airline_code_groups,
    airline_icao_backfill,
)
from aerolag.plans.flights.cleaning import flight_cleaning
from aerolag.plans.flights.labels import labelled_flight_split
from aerolag.plans.ingest.answers import (
    daily_flight_ingest,
    historical_flight_ingest,
    weather_ingest,
)
from aerolag.plans.ingest.backfill import historical_backfill_merge
from aerolag.plans.ingest.cycle import combined_ingest_cycle
from aerolag.plans.ingest.fetch_plans import (
    historical_flight_fetch_plan,
    last_saved_times,
    tracked_flight_fetch_plan,
    weather_fetch_plan,
)
from aerolag.plans.ingest.tracked import tracked_departure_match, tracked_flight_ingest
from aerolag.plans.models.selection import (
    model_family_comparison,
    recall_threshold_tuning,
    walk_forward_backtest,
)
from aerolag.plans.models.training import (
    delay_classifier_scores,
    severity_classifier_scores,
    two_stage_model_training,
)
from aerolag.plans.reports.predictions import (
    prediction_coverage,
    prediction_outcome_report,
)
from aerolag.plans.reports.traffic import (
    approx_delay_percentiles,
    approx_distinct_traffic,
    delay_by_weather,
)
from aerolag.plans.scoring.cycle import airport_batch_scoring_cycle
from aerolag.plans.scoring.live import live_flight_weather_merge
from aerolag.plans.scoring.refresh import ingest_to_prediction_refresh
from aerolag.plans.scoring.runs import (
    batch_delay_scoring,
    rule_cascade_scoring,
    scoring_run_summary,
)
from aerolag.plans.serving.menus import (
    airline_options_page,
    departure_time_options_page,
)
from aerolag.plans.serving.places import city_airport_lookup, ranked_city_menu
from aerolag.plans.serving.predictions import (
    flight_prediction_lookup,
    latest_prediction_per_key,
)
from aerolag.plans.serving.schedules import (
    city_pair_schedule_board,
    remaining_flights_for_request,
)
from aerolag.plans.topics.decoding import (
    flight_filter_funnel,
    flight_message_decode,
    message_dead_letters,
    prediction_message_decode,
    weather_message_decode,
)
from aerolag.plans.topics.envelopes import flight_envelope_publish
from aerolag.plans.topics.replay import topic_replay_from_marker
from aerolag.plans.weather.gaps import weather_gap_report
from aerolag.plans.weather.matching import (
    flight_weather_merge,
    flight_weather_stress,
    nearest_origin_weather,
    weather_lookback_5h,
)
from aerolag.plans.weather.series import weather_features, weather_forward_fill
from aerolag.streaming.chat.deliveries import chat_message_dedup
from aerolag.streaming.chat.dialogue import chat_session_state
from aerolag.streaming.chat.replies import chat_bot_replies, chat_prediction_answers
from aerolag.streaming.chat.visits import chat_sessions
from aerolag.streaming.event_time import watermarked_flight_status
from aerolag.streaming.lateness import flight_stream_lateness
from aerolag.streaming.scoring import stream_cascade_scoring
from aerolag.streaming.smoothing import incremental_smoothing_refresh
from aerolag.streaming.spells import watermarked_weather_spells
from aerolag.streaming.upserts import (
    flight_stream_upsert,
    prediction_stream_upsert,
    storage_sync,
    weather_stream_upsert,
)
from aerolag.streaming.weather import (
    stream_flight_weather_join,
    stream_hourly_weather_rollup,
    stream_weather_features,
)

__all__ = [
    "airline_code_groups",
    "airline_icao_backfill",
    "airline_options_page",
    "airport_batch_scoring_cycle",
    "airport_city_update",
    "airport_country_backfill",
    "airport_directory_import",
    "airport_file_import",
    "airport_reference_check",
    "airport_upload_validation",
    "approx_delay_percentiles",
    "approx_distinct_traffic",
    "batch_delay_scoring",
    "chat_bot_replies",
    "chat_message_dedup",
    "chat_prediction_answers",
    "chat_session_state",
    "chat_sessions",
    "city_airport_lookup",
    "city_pair_schedule_board",
    "combined_ingest_cycle",
    "daily_flight_ingest",
    "delay_by_weather",
    "delay_classifier_scores",
    "delay_smoothing_fit",
    "departure_time_options_page",
    "feature_imputation_report",
    "flight_cleaning",
    "flight_envelope_publish",
    "flight_filter_funnel",
    "flight_message_decode",
    "flight_prediction_lookup",
    "flight_stream_lateness",
    "flight_stream_upsert",
    "flight_weather_merge",
    "flight_weather_stress",
    "historical_backfill_merge",
    "historical_flight_fetch_plan",
    "historical_flight_ingest",
    "incremental_smoothing_refresh",
    "ingest_to_prediction_refresh",
    "labelled_flight_split",
    "last_saved_times",
    "latest_prediction_per_key",
    "live_flight_weather_merge",
    "message_dead_letters",
    "model_family_comparison",
    "model_feature_matrix",
    "nearest_origin_weather",
    "network_stress_features",
    "ordinal_encoding",
    "prediction_coverage",
    "prediction_message_decode",
    "prediction_outcome_report",
    "prediction_stream_upsert",
    "ranked_city_menu",
    "recall_threshold_tuning",
    "remaining_flights_for_request",
    "route_frequency",
    "rule_cascade_scoring",
    "scoring_run_summary",
    "severity_classifier_scores",
    "smoothing_strength_search",
    "storage_sync",
    "stream_cascade_scoring",
    "stream_flight_weather_join",
    "stream_hourly_weather_rollup",
    "stream_weather_features",
    "target_encoding_apply",
    "target_encoding_fit",
    "time_aware_target_encoding",
    "topic_replay_from_marker",
    "tracked_departure_match",
    "tracked_flight_fetch_plan",
    "tracked_flight_ingest",
    "training_serving_skew",
    "two_stage_model_training",
    "walk_forward_backtest",
    "watermarked_flight_status",
    "watermarked_weather_spells",
    "weather_features",
    "weather_fetch_plan",
    "weather_forward_fill",
    "weather_gap_report",
    "weather_ingest",
    "weather_lookback_5h",
    "weather_message_decode",
    "weather_stream_upsert",
]
