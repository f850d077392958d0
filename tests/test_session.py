"""Session helpers: the shared work folder and shipping the package to workers."""

from __future__ import annotations

from orderlake import session


def test_run_folders_are_fresh_and_shared(spark):
    root = session.shared_dir(spark)
    a, b = session.run_dir(spark, "job"), session.run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"


def test_package_is_shipped_once(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED

    def imported_in_worker(_):
        import orderlake
        return orderlake.__name__

    assert spark.range(4).rdd.map(imported_in_worker).collect() == ["orderlake"] * 4
