"""Session helpers: the settings every job assumes, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time (window boundaries are epoch-aligned),
# ANSI mode (sums past 64 bits fail instead of wrapping), adaptive execution (coalescing,
# skew-join splitting, runtime broadcast of small sides)
# and the RocksDB state store, which list state in streaming needs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Files of `DataFrame.checkpoint()` go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "shoal",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with DEFAULT_CONF plus `conf`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Iterative jobs cut their lineage there with `DataFrame.checkpoint()`. The folder must be
    on storage every executor can reach; it is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can "
                "reach before running iterative jobs")
        # In local mode every task runs on this machine, so a fresh local folder is shared.
        import tempfile
        configured = tempfile.mkdtemp(prefix="shoal-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_SHIPPED: set[int] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Operators that run Python inside tasks (record codec, pandas hooks, stream state) refer
    to functions of this package, which the workers must import. When the package is not
    installed on the cluster, a zip of it is added to the session once with `addPyFile`,
    which Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="shoal-code-")
    archive = os.path.join(folder, "shoal.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for here, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(here, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
