"""Parquet tables versioned by numbered commits, for upserts and exactly-once batch sinks.

Each commit is a directory of changed rows that becomes visible once Spark writes its success marker.
A partial commit is therefore ignored and overwritten on retry, while a completed commit is never
rewritten. Only one writer at a time is supported.

To limit read amplification in long-running jobs, every ``fold`` directories at one level are compacted
into one at the next level. The superseded directories are no longer read and may be expired.
Directories are bucketed by their last commit, so finding the active ones lists only a few small buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from kerbside.sources.folders import REPLACE_OPTIONS, SUCCESS_MARKER, Folder

_COMPACTION_TIER_SIZES = (10_000, 100)


class _CommitRange(NamedTuple):
    """A directory containing commits ``first`` through ``last``, inclusive."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        bucket_prefix = "".join(
            f"from-{self.last // size * size:08d}/" for size in _COMPACTION_TIER_SIZES
        )
        return f"{bucket_prefix}commits-{self.first:08d}-{self.last:08d}-{self.level}"


class AppendTable:
    """An append-only table."""

    _BOOKKEEPING = "commit_no bigint"

    def __init__(self, folder: Folder, schema: str, fold: int = 16):
        self.folder = folder
        self.schema = schema
        self.fold = fold
        self.columns = StructType.fromDDL(schema).names

    def next_commit(self) -> int:
        return max((commit_range.last + 1 for commit_range in self._parts()), default=0)

    def has_commit(self, commit_no: int) -> bool:
        return commit_no < self.next_commit()

    def append(self, commit_no: int, df: DataFrame) -> None:
        self._commit(commit_no, df.selectExpr(*self.columns))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding commit ``before``."""
        return self._scan(self._parts(before)).selectExpr(*self.columns)

    def changes(self, commit_no: int) -> DataFrame:
        """Return the rows written by a recent commit."""
        return self._scan([_CommitRange(commit_no, commit_no, 0)]).selectExpr(
            *self.columns
        )

    def _commit(self, commit_no: int, df: DataFrame) -> None:
        if self.has_commit(commit_no):
            return
        # Compact before writing, so the latest commit, which a restarted stream may replay, stays uncompacted.
        while (
            len(tail := self._parts()[-self.fold :]) == self.fold
            and tail[0].level == tail[-1].level
        ):
            self._write(
                _CommitRange(tail[0].first, tail[-1].last, tail[0].level + 1),
                self._folded(self._scan(tail)),
            )
        self._write(
            _CommitRange(commit_no, commit_no, 0),
            df.selectExpr("*", f"{commit_no}L AS commit_no"),
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return df

    def _parts(self, before: float = math.inf) -> list[_CommitRange]:
        """Return the fewest completed ranges covering all commits preceding ``before``, oldest first."""
        ranges = []

        def collect_ranges(prefix: str, depth: int) -> None:
            nonlocal before
            names = [
                path.removeprefix(prefix) for path in self.folder.glob(f"{prefix}*-*")
            ]
            if depth < len(_COMPACTION_TIER_SIZES):
                for name in reversed(names):
                    if int(name.removeprefix("from-")) < before:
                        collect_ranges(f"{prefix}{name}/", depth + 1)
                return
            candidates = (
                _CommitRange(*map(int, name.split("-")[1:])) for name in names
            )
            for commit_range in sorted(
                candidates, key=lambda r: (r.last, r.level), reverse=True
            ):
                if commit_range.last < before and self.folder.has(
                    f"{commit_range.name}/{SUCCESS_MARKER}"
                ):
                    ranges.append(commit_range)
                    before = commit_range.first

        collect_ranges("", 0)
        return ranges[::-1]

    def _scan(self, ranges: Sequence[_CommitRange]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, {self._BOOKKEEPING}")
        return reader.parquet(
            *(f"{self.folder.path}/{commit_range.name}" for commit_range in ranges)
        )

    def _write(self, commit_range: _CommitRange, df: DataFrame) -> None:
        df.write.mode("overwrite").options(**REPLACE_OPTIONS).parquet(
            f"{self.folder.path}/{commit_range.name}"
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, resolved by the latest commit for that key."""

    _BOOKKEEPING = "commit_no bigint, withdrawn boolean"

    def __init__(self, folder: Folder, schema: str, key: Sequence[str], fold: int = 16):
        super().__init__(folder, schema, fold)
        self.key = list(key)
        self._values = [name for name in self.columns if name not in self.key]

    def upsert(self, commit_no: int, df: DataFrame) -> None:
        """Insert or update the rows in ``df``, whose keys must be unique."""
        self.append(commit_no, df)

    def replace(self, commit_no: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only inserts, updates and tombstones."""
        values = struct(*self._values)
        combined_df = new_df.select(*self.key, values.alias("new")).unionByName(
            old_df.select(*self.key, values.alias("old")), allowMissingColumns=True
        )
        changes_df = (
            combined_df.groupBy(*self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                *self.key,
                "inline(array(coalesce(new, old)))",
                "new IS NULL AS withdrawn",
            )
        )
        self._commit(commit_no, changes_df)

    def read(
        self,
        before: float = math.inf,
        scope: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding commit ``before``.

        ``scope`` filters row versions before the deduplication shuffle. If it keeps a version of a row,
        it must also keep all later versions. Any predicate on the key meets this requirement.
        """
        versions_df = self._scan(self._parts(before))
        latest_df = self._folded(scope(versions_df) if scope else versions_df)
        return latest_df.filter("withdrawn IS NOT TRUE").selectExpr(*self.columns)

    def _folded(self, df: DataFrame) -> DataFrame:
        latest = max_by(
            struct("commit_no", "withdrawn", *self._values), "commit_no"
        ).alias("latest")
        return df.groupBy(*self.key).agg(latest).select(*self.key, "latest.*")
