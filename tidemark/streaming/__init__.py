"""Structured Streaming jobs: enrichment into keyed tables, maintained
aggregates, windowed aggregations, a stream-stream interval join,
de-duplication, landing and topic replay. Each job checkpoints its progress
below the folder it is given."""
