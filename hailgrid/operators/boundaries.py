"""Parse and validate GeoJSON boundary files to produce zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    expr,
    from_json,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    upper,
    when,
)

from hailgrid.functions import geometry
from hailgrid.functions.columns import prevent_inlining, full_match
from hailgrid.functions.parsing import parse_json_object
from hailgrid.workspace import materialize, get_shuffle_partitions

# STRING fields keep nested JSON as text, so one malformed feature cannot invalidate its file.
_COLLECTION_SCHEMA = "type STRING, features ARRAY<STRING>"
_FEATURE_SCHEMA = (
    "properties STRUCT<MOVEMENT_ID VARIANT, DISPLAY_NAME STRING>, "
    "geometry STRUCT<type STRING, coordinates STRING>"
)


def explode_features(files: DataFrame) -> DataFrame:
    """Explode `(file_id, city, geojson)` rows into one unvalidated row per feature.

    A file that is not a complete FeatureCollection produces one row with a null `feature_no`.
    """
    features = (
        files.withColumn(
            "file", prevent_inlining(parse_json_object("geojson", _COLLECTION_SCHEMA))
        )
        .withColumn(
            "features", expr("IF(file.type = 'FeatureCollection', file.features, NULL)")
        )
        .filter("features IS NULL OR size(features) > 0")
        .select(
            "file_id", "city", posexplode_outer("features").alias("feature_no", "text")
        )
        # One file may hold much of the input, so repartition to parse its features in parallel.
        .repartition(get_shuffle_partitions(files), "file_id", "feature_no")
        .withColumn("feature", prevent_inlining(from_json("text", _FEATURE_SCHEMA)))
    )
    return features.selectExpr(
        "file_id",
        "city",
        "feature_no",
        "to_json(feature.properties.MOVEMENT_ID) AS id_json",
        "feature.properties.DISPLAY_NAME AS display_name",
        "feature.geometry.type AS kind",
        "feature.geometry.coordinates",
    )


def validate_features(features: DataFrame) -> DataFrame:
    """Convert `explode_features` rows to zone rows with a `problem` column, null if valid."""
    is_integer = full_match("id_json", r'-?\d+|"\d+"')
    parsed = features.select(
        "*",
        when(is_integer, btrim("id_json", lit('"')))
        .try_cast("bigint")
        .alias("movement_id"),
        upper("kind").alias("geometry_type"),
        prevent_inlining(geometry.shape_from_geojson("kind", "coordinates")).alias(
            "shape"
        ),
    )
    validation_error = (
        when(isnull("feature_no"), "unreadable_file")
        .when(isnull("movement_id"), "invalid_id")
        .when(~geometry.is_valid_shape("shape"), "invalid_geometry")
    )
    wkt = geometry.shape_to_wkt("shape", "geometry_type")
    return parsed.withColumn("problem", validation_error).select(
        "file_id",
        "feature_no",
        "problem",
        "movement_id",
        "city",
        "display_name",
        "geometry_type",
        size(geometry.shape_rings("shape")).alias("n_rings"),
        size(geometry.shape_points("shape")).alias("n_points"),
        when(isnull("problem"), wkt).alias("geometry"),
    )


def newest_zones(checked: DataFrame) -> DataFrame:
    """Return each zone's latest valid feature, by `file_id` and then `feature_no`."""
    zone_columns = (
        "city",
        "display_name",
        "geometry_type",
        "n_rings",
        "n_points",
        "geometry",
    )
    return (
        checked.filter("problem IS NULL")
        .groupBy("movement_id")
        .agg(
            max_by(struct(*zone_columns), struct("file_id", "feature_no")).alias("zone")
        )
        .select("movement_id", "zone.*")
    )


def parse_zone_files(files: DataFrame) -> DataFrame:
    return newest_zones(validate_features(explode_features(files)))


def upsert_zones(zones: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert the zones parsed from `files` into `zones`, keyed on `movement_id`."""
    updates = materialize(parse_zone_files(files).select(*zones.columns))
    return zones.join(updates, "movement_id", "left_anti").unionByName(updates)
