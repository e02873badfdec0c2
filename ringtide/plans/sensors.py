"""Sensor feed jobs in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.operators.windows import MINUTE_MS, sliding_counts
from ringtide.session import use_utc
from ringtide.sources.tables import read_table


def sensor_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor id (exact text) and clock minute of reading time."""
    use_utc(spark)
    readings = read_table(spark, tables_dir, "sensor_readings")
    counts = sliding_counts(readings, F.col("sensor_id"), F.col("reading_ms"), MINUTE_MS, MINUTE_MS)
    return counts.select("window_end_ms", F.col("item_id").alias("sensor_id"), "cnt")


# A reading of this temperature marks a faulty sensor, like null and NaN.
FAULT_TEMPERATURE = 9999.0


def sensor_fault_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor id and clock hour of reading time: readings, faulty readings and repeated readings.

    Faulty means a null, NaN or 9999.0 temperature; a repeated reading has the
    same sensor id, reading time and temperature as another one. Per-sensor
    counts are combined before the shuffle, so one very busy sensor costs no
    more than the rows it sends.
    """
    use_utc(spark)
    readings = read_table(spark, tables_dir, "sensor_readings")
    hour_ms = 60 * MINUTE_MS
    faulty = F.col("temperature").isNull() | F.isnan("temperature") | (F.col("temperature") == FAULT_TEMPERATURE)
    per_value = readings.groupBy(
        "sensor_id",
        (F.col("reading_ms") - F.pmod("reading_ms", F.lit(hour_ms))).alias("hour_start_ms"),
        "reading_ms",
        "temperature",
    ).agg(F.count(F.lit(1)).alias("n"), F.max(faulty.cast("int")).alias("is_faulty"))
    return per_value.groupBy("sensor_id", "hour_start_ms").agg(
        F.sum("n").alias("n_readings"),
        F.sum(F.col("n") * F.col("is_faulty")).alias("n_faulty"),
        F.sum(F.col("n") - F.lit(1)).alias("n_repeated"),
    )


def sensor_hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, mean and highest temperature per sensor and clock hour, from sound readings only.

    Faulty temperatures and readings without a set clock are left out, repeated readings
    count once, and ids that differ in case or surrounding spaces are one sensor.
    """
    readings = read_table(spark, tables_dir, "sensor_readings")
    temperature = F.col("temperature")
    finite = ~F.isnan(temperature) & (F.abs(temperature) != F.lit(float("inf")))
    sound = readings.where(finite & (temperature != FAULT_TEMPERATURE) & (F.col("reading_ms") != 0)).select(
        F.lower(F.btrim("sensor_id")).alias("sensor_id"), "reading_ms", "temperature"
    )
    hour = F.col("reading_ms") - F.pmod("reading_ms", F.lit(60 * MINUTE_MS))
    return sound.distinct().groupBy("sensor_id", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("temperature").alias("min_temp"),
        F.avg("temperature").alias("mean_temp"), F.max("temperature").alias("max_temp"),
    )


# DuckDB reference SQL over the table views, used by the tests as an independent check.
SENSOR_MINUTE_COUNTS_SQL = """
SELECT (CAST(floor(reading_ms / 60000.0) AS BIGINT) + 1) * 60000 AS window_end_ms, sensor_id, count(*) AS cnt
FROM sensor_readings GROUP BY 1, 2"""

SENSOR_FAULT_READINGS_SQL = """
WITH per_value AS (
  SELECT sensor_id, reading_ms - (reading_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms, reading_ms, temperature,
         count(*) AS n,
         max(CASE WHEN temperature IS NULL OR isnan(temperature) OR temperature = 9999.0 THEN 1 ELSE 0 END) AS is_faulty
  FROM sensor_readings GROUP BY 1, 2, 3, 4
)
SELECT sensor_id, hour_start_ms, sum(n) AS n_readings, sum(n * is_faulty) AS n_faulty, sum(n - 1) AS n_repeated
FROM per_value GROUP BY 1, 2"""

SENSOR_HOURLY_TEMPERATURE_SQL = """
SELECT sensor_id, hour_start_ms, count(*) AS n_readings, min(temperature) AS min_temp, avg(temperature) AS mean_temp,
       max(temperature) AS max_temp
FROM (
  SELECT DISTINCT lower(trim(sensor_id)) AS sensor_id, reading_ms, temperature,
         CAST(floor(reading_ms / 3600000) AS BIGINT) * 3600000 AS hour_start_ms
  FROM sensor_readings WHERE isfinite(temperature) AND temperature <> 9999.0 AND reading_ms <> 0
) GROUP BY ALL"""
