"""Session settings and shared storage locations.

Jobs that cut lineage or keep state between runs write under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private temporary folder, so a laptop
run works while a cluster run never writes to a machine-local disk.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC wall clock, timestamps without a
# zone, adaptive execution with skew-join splitting; batch jobs run without
# the web UI or console progress bars.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Stored tables are far smaller with it than with Spark's default.
STORED_COMPRESSION = "zstd"


def build_session(app_name: str = "commerce-marts", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a private temporary folder is created and recorded in the
    session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="commerce-marts-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


#: Folders that this module wrote in this process and that still exist.
_stored_folders: set[str] = set()


def cut_lineage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return the stored table.

    Used where a plan must be evaluated exactly once (range boundaries,
    iterative graph rounds, inputs of iterative solvers) and survive the loss
    of an executor. Unlike an eager RDD checkpoint, the plan runs once, and
    later reads get columnar pruning and statistics. The folder goes when
    ``release`` is called on the returned table, or else when the process ends.
    With ``partition_by``, reading one value of that column reads its rows only.
    """
    spark = df.sparkSession
    path = scratch_location(spark, "lineage")
    _stored_folders.add(path)
    df.write.parquet(path, partitionBy=partition_by, compression=STORED_COMPRESSION)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stored_folder = path
    return stored


def without_summary(spark: SparkSession, model: Model) -> Model:
    """The fitted model as read back from the shared checkpoint folder.

    The training summary of a binary classifier holds the session. Tasks that
    score with the model carry it along, and once the session has observed a
    table it can no longer be serialized. A stored model has no summary.
    """
    path = scratch_location(spark, "models")
    _stored_folders.add(path)
    model.save(path)
    loaded = type(model).load(path)
    _delete_stored(path)
    return loaded


def release(*tables: DataFrame) -> None:
    """Delete the stored folders behind tables that ``cut_lineage`` returned and nothing reads any more."""
    for table in tables:
        _delete_stored(getattr(table, "_stored_folder", None))


def _delete_stored(path: str | None) -> None:
    context = SparkContext._active_spark_context
    if path not in _stored_folders or context is None:
        return
    _stored_folders.discard(path)
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@atexit.register
def _delete_all_stored() -> None:
    for path in sorted(_stored_folders):
        _delete_stored(path)
