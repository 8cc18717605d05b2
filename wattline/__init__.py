"""wattline: smart-meter consumption monitoring on Spark.

Batch and streaming jobs over topic records of meter readings: decoding and
parsing JSON payloads, event-time window averages and centroids per city,
the spike feed and its archive, the dashboard views over that feed, and
data-quality reports on the raw records.
"""

__version__ = "0.1.0"
