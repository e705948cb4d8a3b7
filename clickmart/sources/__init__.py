"""Data sources and sinks: CSV exports, the topic, the inbox, stored tables and archives."""
