"""The JDBC serving target replaces rows and keeps each table's primary key.

Uses embedded Derby, which runs inside the Spark JVM (no server).
"""

from __future__ import annotations

import pytest

from earshot.plans import plays
from earshot.plans.serving import JdbcTarget, read_totals, stored_report_job, write_jdbc

DDL = {
    "track_totals": "CREATE TABLE track_totals (user_id VARCHAR(64) NOT NULL, "
    "track_name VARCHAR(256) NOT NULL, artist_name VARCHAR(256) NOT NULL, total_ms BIGINT, "
    "PRIMARY KEY (user_id, track_name, artist_name))",
    "artist_totals": "CREATE TABLE artist_totals (user_id VARCHAR(64) NOT NULL, "
    "artist_name VARCHAR(256) NOT NULL, total_ms BIGINT, PRIMARY KEY (user_id, artist_name))",
    "listener_totals": "CREATE TABLE listener_totals (user_id VARCHAR(64) NOT NULL, "
    "total_ms BIGINT, PRIMARY KEY (user_id))",
}


@pytest.fixture
def derby(spark, work):
    url = f"jdbc:derby:{work}/serving;create=true"
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        for ddl in DDL.values():
            conn.createStatement().execute(ddl)
    finally:
        conn.close()
    return url


def _tables(spark, scale):
    tracks = spark.createDataFrame(
        [("u1", "Echo", "Alder", 5 * scale), ("u1", "Echo", "Birch", 3 * scale)],
        "user_id string, track_name string, artist_name string, total_ms long",
    )
    artists = spark.createDataFrame(
        [("u1", "Alder", 5 * scale), ("u1", "Birch", 3 * scale)],
        "user_id string, artist_name string, total_ms long",
    )
    listeners = spark.createDataFrame([("u1", 8 * scale)], "user_id string, total_ms long")
    return {"track_totals": tracks, "artist_totals": artists, "listener_totals": listeners}


def test_replace_keeps_keys(spark, derby):
    target = JdbcTarget(derby, properties=(("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"),))
    write_jdbc(_tables(spark, 1), target)
    write_jdbc(_tables(spark, 10), target)
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    tracks = spark.read.jdbc(derby, "track_totals", properties=props)
    assert sorted(tuple(r) for r in tracks.collect()) == [
        ("u1", "Echo", "Alder", 50),
        ("u1", "Echo", "Birch", 30),
    ]
    # The primary key survived the replacement: a duplicate key is refused.
    duplicate = spark.createDataFrame([("u1", 1)], "user_id string, total_ms long")
    with pytest.raises(Exception):
        duplicate.write.mode("append").jdbc(derby, "listener_totals", properties=props)


def test_null_names_survive(spark, derby):
    """Names that are NULL, or look like the text that stands for NULL in a key column."""
    target = JdbcTarget(derby, properties=(("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"),))
    rows = [("u", None, None, 1), ("u", "\\N", None, 2), ("u", "\\\\N", "", 3), ("u", "N\\", "A", None)]
    tracks = spark.createDataFrame(rows, "user_id string, track_name string, artist_name string, total_ms long")
    write_jdbc({"track_totals": tracks}, target)
    (stored,) = read_totals(spark, target, ("track_totals",))
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, rows))


def test_answers_come_from_the_database(spark, derby, work):
    target = JdbcTarget(derby, properties=(("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"),))
    write_jdbc(_tables(spark, 1), target)
    own = plays.user_artists(spark, "no tables", "u1", target)
    assert sorted(tuple(r) for r in own.collect()) == [("u1", "Alder", 5), ("u1", "Birch", 3)]
    # The database, not Spark, picks out the listener's rows.
    assert "PushedFilters: [*IsNotNull(USER_ID), *EqualTo(USER_ID,u1)]" in own._jdf.queryExecution().toString().replace("user_id", "USER_ID")
    requests = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, None), (4, "u2")], "request_id long, requested_uid string")
    requests.write.parquet(f"{work}/report_requests.parquet")
    (report,) = stored_report_job(spark, work, target).collect()
    assert (report["user_id"], report["total_ms"]) == ("u1", 8)
    assert [tuple(t) for t in report["top_tracks"]] == [(1, "Echo", "Alder", 5), (2, "Echo", "Birch", 3)]
