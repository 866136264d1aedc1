"""Access to the traffic input tables in a data directory."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civitally.functions import utc
from civitally.sources import filesystem
from civitally.sources.tables import SCHEMAS, from_rows, read_table, table_path
from civitally.traffic.congestion import alerts, with_congestion_index
from civitally.traffic.readings import flatten_archive, get_usable_readings
from civitally.traffic.windows import get_latest_zone_windows, zone_windows


@dataclass
class City:
    """A city's input tables and the derived views shared by most jobs."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def archive(self) -> DataFrame:
        """The unvalidated sensor archive."""
        return read_table(self.spark, self.data_dir, "sensor_readings")

    @cached_property
    def messages(self) -> DataFrame:
        """Raw messages from the broker log."""
        return read_table(self.spark, self.data_dir, "topic_messages")

    @cached_property
    def intersections(self) -> DataFrame:
        """The sensor dimension table, with zones, speed limits and roads."""
        return read_table(self.spark, self.data_dir, "intersections")

    @cached_property
    def approach_counts(self) -> DataFrame:
        """Vehicle counts per approach and 15-minute interval; empty if the table is missing."""
        if not self.has_table("approach_counts"):
            return from_rows(self.spark, [], SCHEMAS["approach_counts"])
        return read_table(self.spark, self.data_dir, "approach_counts")

    @cached_property
    def weather_reports(self) -> DataFrame:
        """Weather reports, including corrections."""
        return read_table(self.spark, self.data_dir, "weather_reports")

    @cached_property
    def incident_reports(self) -> DataFrame:
        """Incident reports, including all revisions."""
        return read_table(self.spark, self.data_dir, "incident_reports")

    @cached_property
    def now(self) -> datetime:
        """The latest ``received_at`` timestamp in the archive."""
        return utc.get_max_timestamp(self.archive, "received_at")

    def in_session(self, spark: SparkSession) -> "City":
        """Return a copy bound to another Spark session, preserving ``now``."""
        city = City(spark, self.data_dir)
        city.now = self.now
        return city

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return filesystem.exists(self.spark, table_path(self.data_dir, name))

    def all_readings(self) -> DataFrame:
        """Return all archived readings, including invalid ones."""
        return flatten_archive(self.archive)

    def readings(self) -> DataFrame:
        """Return the usable archived readings."""
        return get_usable_readings(self.archive)

    def windows(self) -> DataFrame:
        """Aggregate the usable readings by zone and five-minute window."""
        return zone_windows(self.readings(), self.intersections)

    def active_alerts(self) -> DataFrame:
        """Return alerts for zones whose latest window is congested."""
        return alerts(get_latest_zone_windows(self.readings(), self.intersections))

    def indexed_windows(self) -> DataFrame:
        """Return ``windows`` with the congestion index added."""
        return with_congestion_index(self.windows(), self.intersections)
