"""Trip-log jobs against their reference SQL, plus the file round trips."""

import pytest
from pyspark.sql import functions as F
from helpers import assert_same, duck, tables_dir

from rivulet.plans import trips as t

CASES = [
    (t.completed_trips_job, t.COMPLETED_TRIPS_SQL),
    (t.passengers_by_destination_job, t.PASSENGERS_BY_DESTINATION_SQL),
    (t.avg_passengers_by_pickup_job, t.AVG_PASSENGERS_BY_PICKUP_SQL),
    (t.avg_passengers_by_driver_job, t.AVG_PASSENGERS_BY_DRIVER_SQL),
    (t.driver_avg_passengers_trace_job, t.DRIVER_AVG_PASSENGERS_TRACE_SQL),
    (t.trips_text_export_job, t.TRIPS_TEXT_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_reference_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_format_round_trips(spark, folder):
    d = tables_dir(folder)
    n = duck(d).sql("SELECT count(*) FROM trips").fetchall()[0][0]
    rows = {r["format"]: r for r in t.format_round_trip_job(spark, d).collect()}
    assert set(rows) == {"parquet", "orc", "json", "csv"}
    for r in rows.values():
        assert r["row_count"] == n and r["matches"], r


def test_set_aside_passenger_counts(spark):
    # Made-up trips covering each unreadable passenger form.
    rows = [
        ("c1", "p", "Sedan", "Ana", "YeS", "A", "B", "3"),
        ("c1", "p", "Sedan", "Ana", "yes", "A", "B", " 3"),
        ("c2", "p", "Sedan", "Bo", "yes", "A", "B", "2.0"),
        ("c3", "p", "Sedan", "Bo", "yes", "A", "B", "n/a"),
        ("c4", "p", "Sedan", "Bo", "yes", "A", "B", ""),
        ("c5", "p", "Sedan", "Bo", "no", "'null'", "'null'", "'null'"),
        ("c6", "p", "Sedan", "Bo", " yes", "A", "B", "4"),
    ]
    df = spark.createDataFrame(rows, "cab_id string, plate string, cab_type string, driver string, "
                                     "completed string, pickup string, destination string, passengers string")
    df = df.withColumn("logged_at", F.lit("2026-03-02 10:00:00").cast("timestamp"))
    valid, rejected = t.clean_trips(df)
    assert [(r.cab_id, r.passengers) for r in valid.collect()] == [("c1", 3)]
    assert sorted(r.passengers for r in rejected.collect()) == ["", " 3", "2.0", "n/a"]
