"""Readers and writers for shards, log tables, trainer feeds, reports and persistent tables."""
