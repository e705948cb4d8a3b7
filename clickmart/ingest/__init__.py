"""Ingest events from the CSV exports through the topic and the inbox into Bronze, and audit that pipeline."""
