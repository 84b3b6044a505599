"""Intermediate results, kept in the folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor's own disk or memory, so losing an executor loses no result.
"""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_PACKAGE = Path(__file__).parents[1]
_SHIPPING = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    folder = (folder or _create_temp_folder(sc.master)).rstrip("/")
    if current_dir is None or urlparse(folder).path not in current_dir:
        sc.setCheckpointDir(folder)
    return folder


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="mainsight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that a plan can reuse it without recomputing it."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to materialize state between iterations.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration
    until query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, "snapshot")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there.

    A package loaded from an archive, as with `--py-files`, is already distributed and is skipped.
    """
    sc = spark.sparkContext
    archive_name = f"{_PACKAGE.name}-modules.zip"
    with _SHIPPING:
        if _PACKAGE.is_dir() and not any(
            file.endswith(archive_name) for file in sc.listFiles
        ):
            sc.addPyFile(_write_modules(spark, archive_name))


def _write_modules(spark: SparkSession, archive_name: str) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        make_unique_path(spark, "code"), archive_name
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(path).toUri().toString()
