"""Resolve the time zone of each city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by


def resolve_city_time_zones(entries: DataFrame, zones: DataFrame) -> DataFrame:
    """Return `(city, entered, time_zone, fell_back)` for each city in `zones`.

    Uses the latest entry per city. Falls back to UTC if there is no entry or the latest one is not
    an exact IANA Area/Location name.
    """
    latest_entries = entries.groupBy("city").agg(
        max_by("time_zone", "entry_id").alias("entered")
    )
    valid_names = ", ".join(
        f"'{name}'" for name in _list_iana_time_zones(entries.sparkSession)
    )
    return (
        zones.select("city")
        .distinct()
        .join(latest_entries, "city", "left")
        .withColumn("fell_back", expr(f"(entered IN ({valid_names})) IS NOT TRUE"))
        .selectExpr(
            "city", "entered", "IF(fell_back, 'UTC', entered) AS time_zone", "fell_back"
        )
    )


def _list_iana_time_zones(spark: SparkSession) -> list[str]:
    """List Area/Location names from the JVM's tz database, which Spark uses for conversions."""
    ids = spark._jvm.java.lang.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    return [
        name for name in ids.split() if "/" in name and not name.startswith("SystemV/")
    ]
