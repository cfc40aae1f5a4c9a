"""Read and write tables by name under a warehouse directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructType

from kerbside.functions.parsing import quote_identifier
from kerbside.scratch import make_scratch_path
from kerbside.session import overridden
from kerbside.sources.csv_files import READ_OPTIONS, write_csv
from kerbside.sources.folders import REPLACE_OPTIONS, Folder
from kerbside.sources.small_files import read_small_files, write_small_files
from kerbside.sources.tables import TABLES, Table

# IDs that are unsafe as directory names (too long, control characters, reserved by Spark) are replaced by this
# prefix plus their SHA-256. An extra column keeps the original, so it is recoverable from the data files alone.
_HASHED_ID_PREFIX = "__"
_VERBATIM_IDS_COLUMN = "verbatim_ids"
_UNSAFE_PARTITION_VALUE_SQL = r"octet_length({0}) NOT BETWEEN 1 AND 72 OR {0} RLIKE r'\A__|\p{{Cntrl}}|_COPYING_\z'"
_DRAFT, _REPLACED = ".draft-", ".replaced-"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PLAIN_ZSTD_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def path(self, table: Table | str) -> str:
        return f"{self.root}/{table if isinstance(table, str) else table.name}"

    def folder(self, table: Table | str) -> Folder:
        return Folder(self.spark, self.path(table))

    def write(
        self, table: Table, df: DataFrame, only_given_partitions: bool = False
    ) -> None:
        """Overwrite the whole table, or only the partitions present in ``df``."""
        df = df.selectExpr(*_quoted_column_names(table))
        if table.file_format == "csv":
            write_csv(df, self.path(table), table.partition_by)
        elif table.partition_by:
            self._write_partitions(table, df, only_given_partitions)
        else:
            options = REPLACE_OPTIONS | (_PLAIN_ZSTD_OPTIONS if table.varied else {})
            df.write.mode("overwrite").options(**options).parquet(self.path(table))

    def _write_partitions(
        self, table: Table, df: DataFrame, only_given_partitions: bool
    ) -> None:
        """Write a partitioned table. Rebalancing gives small partitions one file and splits large ones across tasks."""
        id_cols = [
            name
            for name, dtype in df.dtypes
            if name in table.partition_by and dtype == "string"
        ]
        if table.regroup:
            df = repartition_for_write(df, table)
        if id_cols:
            df = _hash_unsafe_partition_ids(df, id_cols)
        # Partitioning by ID within each period creates many small partitions, and their count grows with the fleet.
        if (
            id_cols
            and len(table.partition_by) > 1
            and not only_given_partitions
            and self.folder(table).is_mounted()
        ):
            write_small_files(df, self.folder(table), table.partition_by)
            return
        options = REPLACE_OPTIONS | (
            {"partitionOverwriteMode": "dynamic"} if only_given_partitions else {}
        )
        df.write.mode("overwrite").options(**options).partitionBy(
            *table.partition_by
        ).parquet(self.path(table))

    def read(self, table: Table | str) -> DataFrame:
        """Read the table with its declared schema, so IDs in partition paths keep their leading zeros.

        Partitions with hashed IDs are scanned separately, so filters on an ID can still prune the others.
        """
        if isinstance(table, str):
            return (
                self.read(TABLES[table])
                if table in TABLES
                else self.spark.read.parquet(self.path(table))
            )
        if table.file_format == "csv":
            return (
                self.spark.read.schema(table.schema)
                .options(**READ_OPTIONS)
                .csv(self.path(table))
            )
        df = self._scan(
            table, f"{table.schema}, {_VERBATIM_IDS_COLUMN} map<string,string>"
        )
        if id_cols := [
            name
            for name in self.folder(table).partition_columns()
            if (name, "string") in df.dtypes
        ]:
            is_hashed = expr(
                " OR ".join(
                    f"startswith({name}, '{_HASHED_ID_PREFIX}') IS TRUE"
                    for name in id_cols
                )
            )
            restored_df = df.filter(is_hashed).withColumns(
                {name: col(_VERBATIM_IDS_COLUMN)[name] for name in id_cols}
            )
            df = df.filter(~is_hashed).union(restored_df)
        return df.selectExpr(*_quoted_column_names(table))

    def read_whole(self, table: Table) -> DataFrame:
        """Like ``read``, but for full scans: faster over many small partitions, at the cost of partition pruning."""
        folder = self.folder(table)
        partition_cols = (
            folder.partition_columns()
            if table.file_format == "parquet" and folder.has("")
            else []
        )
        id_cols = [
            name
            for name in partition_cols
            if StructType.fromDDL(table.schema)[name].dataType == StringType()
        ]
        if not (id_cols and len(partition_cols) > 1 and folder.is_mounted()):
            return self.read(table)
        df = read_small_files(
            folder,
            f"{table.schema}, {_VERBATIM_IDS_COLUMN} map<string,string>",
            partition_cols,
        )
        restore_sql = f"IF(startswith({{0}}, '{_HASHED_ID_PREFIX}'), {_VERBATIM_IDS_COLUMN}['{{0}}'], {{0}})"
        return df.withColumns(
            {name: expr(restore_sql.format(name)) for name in id_cols}
        ).selectExpr(*_quoted_column_names(table))

    def store(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. A string name denotes an unpartitioned Parquet table."""
        if isinstance(table, str):
            table = Table(
                table, ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
            )
        self.write(table, df)
        return self.read(table)

    def publish(self, staging_name: str) -> None:
        """Promote a directory named by ``make_staging_name``, keeping any previous version as a backup."""
        name, _, attempt_id = staging_name.rpartition(_DRAFT)
        root = Folder(self.spark, self.root)
        if root.has(name):
            root.rename(name, f"{name}{_REPLACED}{attempt_id}")
        root.rename(staging_name, name)

    def finish_publishing(self, name: str) -> None:
        """Complete any ``publish`` of ``name`` that was interrupted between its two renames."""
        root = Folder(self.spark, self.root)
        for staging_name in root.glob(f"{name}{_DRAFT}*"):
            if not root.has(name) and root.has(staging_name.replace(_DRAFT, _REPLACED)):
                root.rename(staging_name, name)

    def register_views(self) -> list[str]:
        """Register the existing pipeline tables as temporary views and return their names."""
        existing_tables = [
            name for name in TABLES if Folder(self.spark, self.root).has(name)
        ]
        for name in existing_tables:
            self.read(name).createOrReplaceTempView(name)
        return existing_tables

    def _scan(self, table: Table, schema: str) -> DataFrame:
        # From the root of a deeply partitioned table, Spark sequentially runs one listing job per directory
        # with many children. Passing all those directories as a glob lists them in a single job.
        reader = self.spark.read.schema(schema)
        parent_glob = "/".join(f"{name}=*" for name in table.partition_by[:-1])
        with overridden(
            self.spark,
            {_LISTING_PARALLELISM_KEY: 2 * self.spark.sparkContext.defaultParallelism},
        ):
            if parent_glob and self.folder(table).matches(parent_glob):
                return reader.option("basePath", self.path(table)).parquet(
                    f"{self.path(table)}/{parent_glob}"
                )
            return reader.parquet(self.path(table))


def make_staging_name(name: str) -> str:
    """Return a unique staging directory name for the next version of ``name``."""
    return f"{name}{_DRAFT}{uuid.uuid4().hex}"


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance ``df`` so each table partition is written by one task, or by several if it is very large."""
    return df.hint("rebalance", *table.partition_by) if table.partition_by else df


def _quoted_column_names(table: Table) -> list[str]:
    return [quote_identifier(name) for name in StructType.fromDDL(table.schema).names]


def _hash_unsafe_partition_ids(df: DataFrame, id_cols: list[str]) -> DataFrame:
    is_unsafe = {name: _UNSAFE_PARTITION_VALUE_SQL.format(name) for name in id_cols}
    map_args = ", ".join(f"'{name}', {name}" for name in id_cols)
    return df.withColumns(
        {
            _VERBATIM_IDS_COLUMN: expr(
                f"IF({' OR '.join(is_unsafe.values())}, map({map_args}), NULL)"
            )
        }
        | {
            name: expr(
                f"IF({is_unsafe[name]}, '{_HASHED_ID_PREFIX}' || sha2({name}, 256), {name})"
            )
            for name in id_cols
        }
    )
