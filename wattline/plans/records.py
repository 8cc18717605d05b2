"""Data-quality jobs over the raw topic records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import cleaning as CL
from wattline.operators import heartbeats as HB
from wattline.operators import readings as R
from wattline.operators import records as Q
from wattline.operators import status as ST
from wattline.operators.dimensions import bounded_broadcast
from wattline.operators.drift import payload_schema_drift as _drift
from wattline.operators.recovery import recover_readings
from wattline.operators.zones import normalize_cities as _normalize
from wattline.plans.readings import readings, subscribed
from wattline.session import checkpoint_root, fresh_location, session_setting, use_utc
from wattline.sinks.tables import current_version, read_current, replace_table
from wattline.sources import tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.meter_records(spark, folder)


def readings_ingest_quarantine(spark: SparkSession, folder: str, readings_target: str | None = None,
                               quarantine_target: str | None = None) -> DataFrame:
    """Ingest records into a typed readings table; return the quarantined records."""
    parsed = Q.checked_ingest(subscribed(spark, folder), R.parse_payloads).persist(StorageLevel.DISK_ONLY)  # two tables, one parse
    root = quarantine_target or fresh_location(spark, "readings_quarantine")
    try:
        good, bad = Q.split_ingest(parsed)
        replace_table(good, readings_target or fresh_location(spark, "readings"))
        replace_table(bad, root)
    finally:
        parsed.unpersist()
    return read_current(spark, root)


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once at different offsets of one topic."""
    return Q.producer_retries(_records(spark, folder))


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once."""
    return Q.replayed_records(_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return Q.offset_gaps(_records(spark, folder))


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per topic and broker-time minute."""
    return Q.ingest_throughput(_records(spark, folder))


def dedup_readings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct readings with their copy counts, written to a table."""
    root = target or fresh_location(spark, "dedup_readings")
    replace_table(Q.dedup_readings(readings(spark, folder)), root)
    return read_current(spark, root)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per city and arrival-delay band."""
    return Q.late_arrivals(readings(spark, folder, keep=("broker_time",)))


def meter_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter: readings ahead of the broker, late, and clock resets."""
    return Q.meter_clock_skew(readings(spark, folder, keep=("broker_time",)))


def normalize_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Raw city spellings and the zone each maps to."""
    return _normalize(readings(spark, folder), tables.city_zones(spark, folder))


def topic_city_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone topic, readings whose payload city belongs to another zone."""
    zones = tables.city_zones(spark, folder)
    on_zone_topics = _records(spark, folder).join(bounded_broadcast(zones.select("topic")), "topic", "left_semi")
    return Q.topic_city_mismatch(R.parse_payloads(on_zone_topics), zones)


def readings_outside_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a known zone placed outside the zone's box."""
    return Q.readings_outside_zone(readings(spark, folder), tables.city_zones(spark, folder))


def meter_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter: heartbeats, statuses, last status and uptime resets from the heartbeat topic."""
    return HB.meter_heartbeats(HB.parse_heartbeats(_records(spark, folder)))


def clean_readings(spark: SparkSession, folder: str, target: str | None = None, rejected_target: str | None = None) -> DataFrame:
    """The readings table for analysis: each physical reading once and repaired; rejected readings go to their own table."""
    repaired = CL.repair_readings(readings(spark, folder), tables.city_zones(spark, folder)).persist(StorageLevel.DISK_ONLY)
    root = target or fresh_location(spark, "clean_readings")
    try:
        replace_table(CL.clean_readings(repaired), root)
        replace_table(CL.rejected_readings(repaired), rejected_target or fresh_location(spark, "rejected_readings"))
    finally:
        repaired.unpersist()
    return read_current(spark, root)


def reading_meter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the status its meter had last reported by then."""
    timed = readings(spark, folder).where("event_time IS NOT NULL AND meter_id IS NOT NULL").select(
        *R.RECORD_ID, "meter_id", "event_time", "consumption_kwh")
    root = fresh_location(spark, "timed_readings")
    replace_table(timed, root)  # read twice, so parsed once
    return ST.with_last_status(read_current(spark, root), ST.status_reports(_records(spark, folder)))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and JSON types that the payloads of each topic carry, and whether the reading schema knows them."""
    records = _records(spark, folder)
    checkpoint_root(spark)
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        return _drift(records)


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Records set aside by the ingest that can be repaired; they join the readings table and leave the quarantine."""
    base = fresh_location(spark, "quarantine_recovery")
    readings_root, quarantine_root = base + "/readings", base + "/quarantine"
    quarantine = readings_ingest_quarantine(spark, folder, readings_root, quarantine_root)
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        replace_table(recover_readings(quarantine, tables.city_zones(spark, folder)), base + "/checked")
    checked = read_current(spark, base + "/checked")
    recovered = checked.where("recovered").drop("raw", "recovered")
    stored = read_current(spark, readings_root).columns
    recovered.withColumn("corrupt", F.lit(False)).select(*stored).write.mode("append").parquet(current_version(spark, readings_root))
    replace_table(checked.where("NOT recovered").select(*quarantine.columns), quarantine_root)
    return recovered
