"""Cab trip statistics: cleaning the trip log, passenger totals and averages per
destination, pickup place and driver, a per-trip running-average trace, a text
export and format round trips.

The log is all text. A trip is completed when ``completed`` equals ``yes`` in
any letter case (no trimming); a completed trip is valid when ``passengers`` is
one or more ASCII digits. Whole-row repeats count once.

Scale notes: per-key totals are partial aggregations. The running trace uses
the block-ordered running aggregate, so the hot driver is split over balanced
blocks instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import digits_to_int
from rivulet.operators.ordered import Running, running_frame
from rivulet.schemas import TRIPS
from rivulet.session import use_utc
from rivulet.sources.files import FORMATS, read_format, read_lines, scratch_folder, write_format, write_lines
from rivulet.sources.tables import read_table

TRIP_COLUMNS = ["cab_id", "plate", "cab_type", "driver", "pickup", "destination", "passengers", "logged_at"]


def clean_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (valid completed trips with integer passengers, completed
    trips set aside for an unreadable passenger count). Trips not completed are
    in neither."""
    completed = trips.distinct().where(F.lower(F.col("completed")) == "yes")
    readable = F.col("passengers").rlike(r"^[0-9]+\z")
    valid = completed.where(readable).withColumn("passengers", digits_to_int(F.col("passengers")))
    rejected = completed.where(~readable)
    return valid.select(*TRIP_COLUMNS), rejected


def _valid(trips: DataFrame) -> DataFrame:
    return clean_trips(trips)[0]


def passengers_by(trips: DataFrame, key: str) -> DataFrame:
    """Per ``key``: trip count, passenger total and average passengers per trip."""
    return _valid(trips).groupBy(key).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passengers").cast("long").alias("total_passengers"),
    ).withColumn("avg_passengers", F.col("total_passengers").cast("double") / F.col("trip_count").cast("double"))


def trip_stats(trips: DataFrame) -> DataFrame:
    """Trips, passengers and averages per destination, pickup place and driver in one
    table of ``(statistic, name)``; destinations have no average."""
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).alias("name"))
                                for c in ("destination", "pickup", "driver")]))
    totals = _valid(trips).select(names.alias("n"), "passengers").groupBy("n.statistic", "n.name").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("passengers").cast("long").alias("total_passengers"))
    average = F.col("total_passengers").cast("double") / F.col("trip_count").cast("double")
    return totals.withColumn("avg_passengers", F.when(F.col("statistic") != "destination", average))


def driver_trace(trips: DataFrame) -> DataFrame:
    """After every completed trip of a driver, in log order, the driver's running
    average passengers."""
    order = ["logged_at", "cab_id", "pickup", "destination", "passengers", "plate", "cab_type"]
    traced = running_frame(_valid(trips), ["driver"], order, [
        Running("trip_no", "count", F.lit(1)),
        Running("_passengers", "sum", F.col("passengers").cast("long")),
    ], keep=[])
    return traced.select(
        "driver", F.col("trip_no").cast("long").alias("trip_no"), "logged_at", "cab_id", "passengers",
        (F.col("_passengers").cast("double") / F.col("trip_no").cast("double")).alias("running_avg"),
    )


def export_trip_lines(trips: DataFrame, path: str) -> None:
    """Write valid completed trips as space-separated lines, no header."""
    write_lines(_valid(trips), path, ["cab_id", "driver", "pickup", "destination", "passengers"], " ")


def round_trip_formats(spark: SparkSession, trips: DataFrame, base: str) -> DataFrame:
    """Write ``trips`` in every format of :data:`FORMATS` under ``base`` and read each
    back with the declared schema. One row per format: rows read back and
    whether they equal the input as a multiset."""
    results = []
    for fmt in FORMATS:
        path = f"{base}/{fmt}"
        write_format(trips, path, fmt)
        back = read_format(spark, path, fmt, TRIPS)
        diff = back.exceptAll(trips).unionAll(trips.exceptAll(back))
        rows = back.agg(F.count(F.lit(1)).alias("row_count"))
        same = diff.agg((F.count(F.lit(1)) == 0).alias("matches"))
        results.append(rows.crossJoin(same).select(F.lit(fmt).alias("format"), "row_count", "matches"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- jobs over the tables

def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trips")


def completed_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid completed trips with typed passenger counts."""
    return _valid(_trips(spark, tables_dir))


def passengers_by_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers and trips per destination."""
    return passengers_by(_trips(spark, tables_dir), "destination").select("destination", "total_passengers",
                                                                         "trip_count")


def avg_passengers_by_pickup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average passengers per trip for each pickup place."""
    return passengers_by(_trips(spark, tables_dir), "pickup")


def avg_passengers_by_driver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average passengers per trip for each driver."""
    return passengers_by(_trips(spark, tables_dir), "driver")


def driver_avg_passengers_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's running average passengers after every trip."""
    return driver_trace(_trips(spark, tables_dir))


def trips_text_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the lines to a fresh folder under the checkpoint folder and read them back."""
    path = scratch_folder(spark, "trips-text")
    export_trip_lines(_trips(spark, tables_dir), path)
    return read_lines(spark, path).select(F.col("value").alias("line"))


def format_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip log written and read back in four file formats."""
    return round_trip_formats(spark, _trips(spark, tables_dir), scratch_folder(spark, "trips-formats"))


# Reference SQL (DuckDB dialect) over the tables registered as views.

_VALID_TRIPS = """
v AS (SELECT cab_id, plate, cab_type, driver, pickup, destination, passengers::INTEGER AS passengers, logged_at
      FROM (SELECT DISTINCT * FROM trips)
      WHERE lower(completed) = 'yes' AND regexp_full_match(passengers, '[0-9]+'))"""

COMPLETED_TRIPS_SQL = f"WITH {_VALID_TRIPS} SELECT * FROM v"

PASSENGERS_BY_DESTINATION_SQL = f"""
WITH {_VALID_TRIPS}
SELECT destination, sum(passengers)::BIGINT AS total_passengers, count(*) AS trip_count FROM v GROUP BY destination
"""


def _avg_by(key: str) -> str:
    return f"""
WITH {_VALID_TRIPS}
SELECT {key}, count(*) AS trip_count, sum(passengers)::BIGINT AS total_passengers,
       sum(passengers)::DOUBLE / count(*) AS avg_passengers
FROM v GROUP BY {key}
"""


AVG_PASSENGERS_BY_PICKUP_SQL = _avg_by("pickup")
AVG_PASSENGERS_BY_DRIVER_SQL = _avg_by("driver")

TRIP_STATS_SQL = f"""
WITH {_VALID_TRIPS},
n AS (SELECT 'destination' AS statistic, destination AS name, passengers FROM v
      UNION ALL SELECT 'pickup', pickup, passengers FROM v UNION ALL SELECT 'driver', driver, passengers FROM v)
SELECT statistic, name, count(*) AS trip_count, sum(passengers)::BIGINT AS total_passengers,
       CASE WHEN statistic <> 'destination' THEN sum(passengers)::DOUBLE / count(*) END AS avg_passengers
FROM n GROUP BY statistic, name
"""

DRIVER_AVG_PASSENGERS_TRACE_SQL = f"""
WITH {_VALID_TRIPS},
r AS (SELECT *, row_number() OVER w AS trip_no, sum(passengers) OVER w AS s FROM v
      WINDOW w AS (PARTITION BY driver ORDER BY logged_at, cab_id, pickup, destination, passengers, plate, cab_type
                   ROWS UNBOUNDED PRECEDING))
SELECT driver, trip_no, logged_at, cab_id, passengers, s::DOUBLE / trip_no AS running_avg FROM r
"""

TRIPS_TEXT_EXPORT_SQL = f"""
WITH {_VALID_TRIPS}
SELECT concat_ws(' ', cab_id, driver, pickup, destination, passengers::VARCHAR) AS line FROM v
"""
