"""Readers for stored tables, topic records and the archived feed."""
