"""Structured Streaming jobs: the monitor, replays of stored records, and the
streams that follow the archived feed."""
