"""Readers of the three inputs and the ingest steps that type them."""

from windrift.sources.logs import LogIngest, first_deliveries, ingest_log_messages
from windrift.sources.signals import sensor_events, signal_rejects
from windrift.sources.tables import read_device_signals, read_log_messages, read_table, read_ticks, readings

__all__ = [
    "LogIngest", "first_deliveries", "ingest_log_messages", "sensor_events", "signal_rejects",
    "read_device_signals", "read_log_messages", "read_table", "read_ticks", "readings",
]
