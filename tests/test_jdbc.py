"""JDBC read options: parallel ranges, zone-less timestamps, credentials from arguments or the environment."""

import pytest

from ledgerline.sources import jdbc


def test_partitioned_options(monkeypatch):
    monkeypatch.delenv(jdbc.USER_ENV, raising=False)
    monkeypatch.delenv(jdbc.PASSWORD_ENV, raising=False)
    parts = jdbc.JdbcPartitioning("id", 1, 1_000_000, 16)
    opts = jdbc.jdbc_options("jdbc:postgresql://db/card", "movimento", "org.postgresql.Driver", partitioning=parts, fetch_size=5000)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "16"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000000")
    assert opts["fetchsize"] == "5000" and opts["preferTimestampNTZ"] == "true"
    assert "user" not in opts and "password" not in opts


def test_credentials_from_environment(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv(jdbc.USER_ENV, "reader")
    monkeypatch.setenv(jdbc.PASSWORD_ENV, "not-a-real-secret")
    opts = jdbc.jdbc_options("jdbc:x", "conta", "Driver")
    assert (opts["user"], opts["password"]) == ("reader", "not-a-real-secret")
    explicit = jdbc.jdbc_options("jdbc:x", "conta", "Driver", user="other", password="also-made-up")
    assert (explicit["user"], explicit["password"]) == ("other", "also-made-up")


def test_partitioning_is_validated():
    with pytest.raises(ValueError):
        jdbc.JdbcPartitioning("id", 10, 1, 4)
    with pytest.raises(ValueError):
        jdbc.JdbcPartitioning("id", 1, 10, 0)


def test_jdbc_source_passes_partitioning_per_table():
    from ledgerline.sources.tables import JdbcSource

    src = JdbcSource("jdbc:x", "Driver", partitioning={"movimento": jdbc.JdbcPartitioning("id", 0, 100, 4)})
    assert src.partitioning["movimento"].num_partitions == 4


def test_bounds_query():
    assert jdbc.bounds_query("movimento", "id") == "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM movimento) bounds"


def test_export_job_reads_tables_in_parallel_ranges(monkeypatch):
    from ledgerline.plans import export_job
    from ledgerline.sources import tables

    class Bounds:
        def first(self):
            return (5, 905)

    # No database: the bounds are made up, and the read's arguments are kept.
    monkeypatch.setattr(jdbc, "read_table", lambda *args: Bounds())
    monkeypatch.setattr(tables, "read_table", lambda *args: args)
    argv = ["--jdbc-url", "jdbc:x", "--target", "out.csv"]
    read = export_job.source_of(export_job._parse_args(argv)).raw(None, "movimento")
    assert jdbc.JdbcPartitioning("id", 5, 905, 16) in read
    read = export_job.source_of(export_job._parse_args([*argv, "--jdbc-partitions", "1"])).raw(None, "movimento")
    assert not any(isinstance(a, jdbc.JdbcPartitioning) for a in read)
