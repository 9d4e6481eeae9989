"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the library: adaptive execution re-plans
# joins and shuffle sizes from runtime statistics, and splits skewed
# partitions (one country can hold a large share of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "voltline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder; on a cluster a
    machine-local folder would be invisible to the executors, so the
    setting is required there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="voltline-")
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/voltline-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable in the executors' Python workers.

    Steps that run Python on executors (workbook decoding, the curve fit)
    pickle functions by module name.  The package folder (default: this
    library) is zipped once per application into the shared folder (local
    or remote, written through the Hadoop file system) and added with
    ``addPyFile``, which is what ``--py-files`` would do.
    """
    import io
    import os
    import zipfile

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package_dir.rstrip("/"))
    key = (spark.sparkContext.applicationId, name)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(package_dir.rstrip("/"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, parent))
    archive = f"{run_dir(spark, 'pyfiles-' + name)}/{name}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(str(fs.makeQualified(path)))
    _SHIPPED.add(key)
