"""Bounded-memory approximations of metrics that would otherwise require shuffling every distinct value."""
