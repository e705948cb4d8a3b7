"""Prepare text for language-model training: filtering, deduplication, formatting, packing and sharding."""
