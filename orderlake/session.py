"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Defaults of a session built here.  Times display in UTC and AQE is on, so
# shuffles are coalesced and skewed joins split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with orderlake's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key != "spark.ui.enabled":
            spark.conf.set(key, value)
    return spark


# Settings a job needs on whatever session it is given.  The time zone is
# not among them: every time conversion names UTC explicitly.
JOB_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Stream state lives on disk and may outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints under it, so lineage is cut
    on storage every executor can reach.  A local-mode session without the
    setting gets a fresh folder under the system temp dir; a cluster session
    without it is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="orderlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    apply_job_conf(spark)
    return f"{shared_dir(spark)}/orderlake/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Jobs that run Python inside tasks (a pandas UDF, a stateful pandas
    function) pickle references to orderlake functions, so each worker
    must be able to import the package.  The package's sources are zipped
    once per application and added with ``addPyFile``, which the driver
    serves to every executor, like ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="orderlake-pyfiles-"), "orderlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file, in whatever store it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def table_versions(spark: SparkSession, table: str) -> list[int]:
    """Finished versions (``v=<n>`` folders) of a versioned table, ascending.

    A version counts once its write has committed; an interrupted one is ignored."""
    numbers = sorted(int(v[2:]) for v in list_dirs(spark, table) if v.startswith("v="))
    return [n for n in numbers if path_exists(spark, f"{table}/v={n}/_SUCCESS")]


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest finished version of a versioned table, None before the first."""
    versions = table_versions(spark, table)
    return spark.read.parquet(f"{table}/v={versions[-1]}") if versions else None


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and return the stored rows.

    Earlier versions stay, so ``df`` may be built from the newest one."""
    versions = table_versions(df.sparkSession, table)
    path = f"{table}/v={versions[-1] + 1 if versions else 1}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


__all__ = ["build_session", "apply_job_conf", "shared_dir", "run_dir", "ship_package", "path_exists", "is_file",
           "list_dirs", "table_versions", "read_version", "write_version"]
