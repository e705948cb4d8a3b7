"""Scheduler entry points that run multiple jobs in sequence."""
