"""Distribute code to executors and materialize intermediate tables in shared storage."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.session import defaults
from repo_pulse.sources.storage import materialize, resolve_work_folder

PACKAGE_DIR = Path(__file__).resolve().parents[1]

# A step's shuffle files are unused once its result is written, so Spark can delete them right away.
STEP_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    # The JVM and the Python worker hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, even on executors where it is not installed."""
    if not PACKAGE_DIR.is_dir():
        return  # The package was imported from an archive that spark-submit has already shipped.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(PACKAGE_DIR.parent)),
                source_file.read_bytes(),
            )
    folder = resolve_work_folder(spark, PACKAGE_DIR.name)
    archive_name = f"{Path(folder.path).name}.zip"
    folder.add_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).qualified)


def stored(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, so it is computed once and survives executor loss."""
    with defaults(df.sparkSession, STEP_DEFAULTS):
        return materialize(df, resolve_work_folder(df.sparkSession, step_name))
