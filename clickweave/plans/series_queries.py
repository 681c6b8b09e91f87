"""Jobs over stored series points (series_points)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import series
from clickweave.plans.inputs import series_points
from clickweave.session import new_work_path
from clickweave.streaming.store import publish, read_current

# Key looked up by default: the login counter of the first app.
DEFAULT_LOOKUP_KEY = "app00-000.login"
# Defaults for rewriting points: a placeholder value and key.
DEFAULT_VALUE = 0
DEFAULT_KEY = "all"


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series as one ordered list of (ts_ms, value) with its length."""
    return series.collect_series(series_points(spark, data_dir))


def lookup_series(spark: SparkSession, data_dir: str, key: str = DEFAULT_LOOKUP_KEY) -> DataFrame:
    """One series' whole history by exact key."""
    return series.lookup_series(series_points(spark, data_dir), key)


def list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the stored series."""
    return series.list_series(series_points(spark, data_dir))


def series_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' latest point."""
    return series.series_latest_value(series_points(spark, data_dir))


def series_increase_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of each series, right across counters that began again."""
    return series.increase_by_hour(series_points(spark, data_dir))


def series_with_value(spark: SparkSession, data_dir: str, value: int | None = DEFAULT_VALUE) -> DataFrame:
    """Every point with its value replaced."""
    return series.series_with_value(series_points(spark, data_dir), value)


def series_with_key(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                    value: int | None = None) -> DataFrame:
    """Every point moved to one key; the value too when given."""
    return series.series_with_key(series_points(spark, data_dir), key, value)


def series_to_text(spark: SparkSession, data_dir: str, keyed: bool = True,
                   out_dir: str | None = None) -> DataFrame:
    """Writes the points as a text folder, one line each, and returns the lines.

    They are not read back from the folder: a key that holds a line break would
    come back as several rows.
    """
    lines = series.series_to_text(series_points(spark, data_dir), keyed)
    lines.write.mode("overwrite").text(out_dir or new_work_path(spark, "series-text"))
    return lines


def compact_series_store_job(spark: SparkSession, data_dir: str, keep_days: int = 7, store: str | None = None) -> DataFrame:
    """Writes the series store thinned out and sorted by key; readers see the old or the new store.

    Recent points, and every hour's increase, stay as they are. Run on a store of
    its own result, the job changes nothing.
    """
    store = store or new_work_path(spark, "series-store")
    thinned = series.thin_out(series_points(spark, data_dir), keep_days)
    publish({"points": thinned.repartitionByRange("key", "ts_ms").sortWithinPartitions("key", "ts_ms", "value")}, store)
    return read_current(spark, store, "points")
