"""Readers for landed API pages and the list of repositories.

Each table is stored in the data folder as ``<name>.parquet``, which may be a file or a folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repo_pulse.sources import schemas

PAGE_FILE_PATTERN = r"/([^/]+)/(\d+)/(\d+)/(\d+)\.json$"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed responses from the API's list endpoints, one row per response."""
    return spark.read.schema(schemas.PAGES_SCHEMA).parquet(
        f"{data_dir}/api_pages.parquet"
    )


def read_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed responses from the pull request detail endpoint, one row per response."""
    reader = spark.read.schema(schemas.DETAIL_RESPONSES_SCHEMA)
    return reader.parquet(f"{data_dir}/api_detail_responses.parquet")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages that a fetcher saved as ``<entity>/<repo_id>/<listing_id>/<page_no>.json``.

    The result has the same schema as ``read_pages``. Each file is treated as a successful
    response, with its modification time as ``fetched_at``.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = col("_metadata.file_path")
    entity, repo_id, listing_id, page_no = (
        regexp_extract(path, PAGE_FILE_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return files_df.where(path.rlike(PAGE_FILE_PATTERN)).select(
        xxhash64(entity, repo_id, listing_id, page_no).alias("page_id"),
        listing_id.cast("bigint").alias("listing_id"),
        repo_id.cast("bigint").alias("repo_id"),
        entity.alias("entity"),
        page_no.cast("int").alias("page_no"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("status"),
        col("value").alias("body"),
    )


def read_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked repositories. Raw tables may also contain rows for untracked ones."""
    return spark.read.schema(schemas.REPOSITORIES_SCHEMA).parquet(
        f"{data_dir}/repositories.parquet"
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``api_pages`` or a raw table as a stream, optionally limiting files per micro-batch."""
    reader = spark.readStream.schema(
        schemas.PAGES_SCHEMA if table == "api_pages" else schemas.RAW_SCHEMA
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source only accepts a single file via a glob, hence the trailing "[t]".
    return reader.parquet(f"{data_dir}/{table}.parque[t]", recursiveFileLookup=True)


@dataclass(frozen=True)
class Feed:
    """Provides streaming reads and batch lookups for the raw tables in a data folder."""

    spark: SparkSession
    data_dir: str
    batch_files: int | None = None

    def stream(self, table: str) -> DataFrame:
        """Read a raw table as a file stream."""
        return read_stream(self.spark, self.data_dir, table, self.batch_files)

    def table(self, table: str) -> DataFrame:
        """Batch read a full raw table, which may include files the stream has not processed yet."""
        reader = self.spark.read.schema(schemas.RAW_SCHEMA)
        return reader.parquet(
            f"{self.data_dir}/{table}.parquet", recursiveFileLookup=True
        )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation of run metadata that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
