"""Streaming file sources for raw data in landing directories."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.archive import RAW_SCHEMAS
from kerbside.sources.csv_files import DISPATCH_CSV, GPS_CSV, CsvSource

# By default a file stream ignores files a week older than the newest, which would skip restored uploads.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory that continuously receives new files.

    Parquet files use the archive schema. CSV files use the export schema, with their modification time
    as the landing time. ``one_line_rows`` makes large CSV files splittable, as in ``CsvSource``.
    """

    spark: SparkSession
    path: str
    file_format: Literal["parquet", "csv"] = "parquet"
    files_per_batch: int | None = None
    one_line_rows: bool = False

    def pings(self) -> DataFrame:
        return self._stream("gps_raw", GPS_CSV)

    def dispatch(self) -> DataFrame:
        return self._stream("dispatch_raw", DISPATCH_CSV)

    def _stream(self, name: str, csv_source: CsvSource) -> DataFrame:
        reader = self.spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "parquet":
            return reader.schema(RAW_SCHEMAS[name]).parquet(self.path)
        return replace(csv_source, one_line_rows=self.one_line_rows).stream(
            reader, self.path
        )
