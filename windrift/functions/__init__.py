"""Column-level functions: time text, event flags and printed text forms."""

from windrift.functions.flags import (above_threshold, is_client_error, is_connected, is_disconnected,
                                      round_robin_key)
from windrift.functions.text import pattern_message, record_text, transition_message, tuple_text
from windrift.functions.time import (local_time_of_day, log_time_text, parse_iso_local, parse_log_time,
                                     time_bucket, utc_wall_time)

__all__ = [
    "above_threshold", "is_client_error", "is_connected", "is_disconnected", "round_robin_key",
    "pattern_message", "record_text", "transition_message", "tuple_text",
    "local_time_of_day", "log_time_text", "parse_iso_local", "parse_log_time", "time_bucket", "utc_wall_time",
]
