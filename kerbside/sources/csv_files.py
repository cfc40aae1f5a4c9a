"""Read and write RFC 4180 CSV, preserving quotes, backslashes, line breaks and surrounding whitespace."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    assert_true,
    col,
    concat,
    create_map,
    explode,
    expr,
    from_csv,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from kerbside.functions.parsing import parse_csv_line, quote_identifier
from kerbside.operators.joins import broadcast_if_small, with_pushdown_barrier
from kerbside.scratch import checkpoint
from kerbside.sources.folders import REPLACE_OPTIONS

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV is not splittable, so each file is read by a single task.
READ_OPTIONS = WRITE_OPTIONS | {"multiLine": "true"}
BYTE_ORDER_MARK = "\ufeff"
EXTRA_FIELDS_COLUMN = "further"
# The default maxColumns limit of Spark's CSV reader.
MAX_COLUMNS = 20_480
# Matches a line of zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r"""\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z"""
)

# The columns of the routes CSV.
ROUTE_COLUMNS = (
    "route_id",
    "ag",
    "di",
    "f",
    "il",
    "iscomplete",
    "l",
    "lu",
    "name",
    "poly",
    "rd",
    "rr",
    "seq",
    "sf",
    "sid",
    "so",
    "unactive",
    "o",
    "distance",
    "isfreeride",
    "islive",
    "mticketenabled",
    "routepassenabled",
    "polyindicesforstops",
)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    df.write.mode(mode).options(**WRITE_OPTIONS, **REPLACE_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def column_names(names_df: DataFrame) -> list[str]:
    """Collect the sorted distinct values of a single column. Raise if their count reaches ``MAX_COLUMNS``."""
    rows = names_df.distinct().limit(MAX_COLUMNS).collect()
    if len(rows) == MAX_COLUMNS:
        raise ValueError(f"The data names {MAX_COLUMNS} columns or more.")
    return sorted(name for (name,) in rows)


@dataclass(frozen=True)
class CsvSource:
    """A CSV export format. ``headers`` maps column names to lowercase CSV header names.

    ``one_line_rows`` declares that no value contains a line break. Large files are then split across
    tasks, and a multiline record fails the job. With ``keep_further``, columns not listed in
    ``headers`` are kept as strings in the ``further`` map column.
    """

    headers: Mapping[str, str]
    optional: frozenset[str] = frozenset()
    one_line_rows: bool = False
    keep_further: bool = False

    def read(
        self, spark: SparkSession, path: str, with_landed_at: bool = False
    ) -> DataFrame:
        """Read a directory of CSV files as strings, resolving columns by name regardless of order or case.

        All files in the directory must share a header. A mismatch fails the job rather than
        misaligning columns. ``landed_at`` is the file's modification time.
        """
        df = spark.read.options(**READ_OPTIONS, enforceSchema="false").csv(path)
        names = [name.lstrip(BYTE_ORDER_MARK).lower() for name in df.columns]
        if missing := [header for header in self._required() if header not in names]:
            raise ValueError(f"The CSV files in {path} lack the columns {missing}.")
        metadata_exprs = (
            ["_metadata.file_modification_time AS _landed_at"] if with_landed_at else []
        )
        if self.one_line_rows:
            lines_df = spark.read.text(path)
            df = self._parsed(
                lines_df.selectExpr("*", *metadata_exprs),
                names[: len(names) + 1 - len(lines_df.columns)],
            )
        else:
            df = df.selectExpr("*", *metadata_exprs)
        csv_cols = {
            name: col(quote_identifier(column))
            for name, column in zip(names, df.columns)
        }
        columns = [
            csv_cols.pop(header, expr("string(NULL)")).alias(name)
            for name, header in self.headers.items()
        ]
        if self.keep_further:
            extra_fields = create_map(
                *(
                    item
                    for name, value in csv_cols.items()
                    for item in (lit(name), value)
                )
            )
            columns.append(
                extra_fields.cast("map<string,string>").alias(EXTRA_FIELDS_COLUMN)
            )
        return df.select(
            *columns,
            *([col("_landed_at").alias("landed_at")] if with_landed_at else []),
        )

    def read_by_own_headers(self, spark: SparkSession, path: str) -> DataFrame:
        """Recursively read CSV files as strings using per-file headers, with one data scan for all header layouts.

        Extra columns from any header follow the declared columns. They keep their exact names and are null
        where empty or missing. Each header must be a single line with all required names and no duplicates.
        """
        headers_df = checkpoint(self._file_headers(spark, path))
        known = list(self.headers.values())
        extra = column_names(
            headers_df.select(explode("names").alias("name")).filter(
                ~lower("name").isin(known)
            )
        )
        positions = [
            array_position(transform("names", lambda name: lower(name)), name)
            for name in known
        ]
        positions += [array_position("names", name) for name in extra]
        layouts_df = broadcast_if_small(
            headers_df.select(
                "file", array(*positions).cast("array<int>").alias("places")
            )
        )

        fields = [
            f"_{i}"
            for i in range(
                headers_df.agg(F.max(size("names"))).first()[0] or len(known)
            )
        ]
        reader = spark.read.option("recursiveFileLookup", True)
        file_path_expr = "_metadata.file_path AS file"
        if self.one_line_rows:
            df = _split_lines(reader.text(path).selectExpr("*", file_path_expr), fields)
            df = df.filter(~self._is_header(fields).eqNullSafe(True))
        else:
            schema = ", ".join(f"{name} string" for name in fields)
            df = (
                reader.schema(schema)
                .options(**READ_OPTIONS)
                .csv(path)
                .selectExpr("*", file_path_expr)
            )
        joined_df = df.join(layouts_df, "file", "left").select(
            array(*fields).alias("fields"),
            expr(
                "coalesce(places, raise_error('A CSV file has no usable header: ' || file)) AS places"
            ),
        )
        value_exprs = (
            f"nullif(get(fields, places[{i}] - 1), '')" for i in range(len(positions))
        )
        return joined_df.selectExpr(*value_exprs).toDF(*self.headers, *extra)

    def stream(
        self, reader: DataStreamReader, path: str, partition_schema: Sequence[str] = ()
    ) -> DataFrame:
        """Stream files that have exactly the declared columns, adding partition columns and ``landed_at``."""
        headers = list(self.headers.values())
        landed_at = "_metadata.file_modification_time AS landed_at"
        if self.one_line_rows:
            lines_df = reader.schema(
                ", ".join(["value string", *partition_schema])
            ).text(path)
            df = self._parsed(lines_df.selectExpr("*", landed_at), headers)
        else:
            schema = ", ".join(
                [*(f"`{header}` string" for header in headers), *partition_schema]
            )
            raw_df = (
                reader.schema(schema)
                .options(**READ_OPTIONS, enforceSchema="false")
                .csv(path)
            )
            df = raw_df.selectExpr("*", landed_at)
        return df.toDF(*self.headers, *df.columns[len(headers) :])

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        mode: str = "overwrite",
    ) -> None:
        """Write ``df`` as CSV with this source's header names."""
        columns = [col(name).alias(header) for name, header in self.headers.items()]
        write_csv(df.select(*columns, *partition_by), path, partition_by, mode)

    def splittable_for(self, df: DataFrame) -> CsvSource:
        """Return a copy of this source, enabling ``one_line_rows`` only if ``df`` would round-trip in that mode."""
        unsafe_chars = ("\r", "\n", BYTE_ORDER_MARK)
        has_unsafe_char = reduce(
            or_,
            (
                col(name).contains(char)
                for name in self.headers
                for char in unsafe_chars
            ),
        )
        return replace(
            self,
            one_line_rows=df.filter(
                has_unsafe_char | self._is_header(list(self.headers))
            ).isEmpty(),
        )

    def _file_headers(self, spark: SparkSession, path: str) -> DataFrame:
        """Return each ``file`` and its header ``names``, parsed from the first line containing all required names."""
        lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
        )
        return (
            lines_df.filter(
                reduce(
                    and_,
                    (lower("value").contains(header) for header in self._required()),
                )
            )
            .withColumn("place", struct("block", monotonically_increasing_id()))
            .groupBy("file")
            .agg(
                regexp_replace(
                    min_by("value", "place"), f"^{BYTE_ORDER_MARK}", ""
                ).alias("header")
            )
            .select(
                "file",
                parse_csv_line("header").alias("names"),
                parse_csv_line("lower(header)").alias("lowered"),
            )
            .filter(size(array_except(lit(self._required()), "lowered")) == 0)
            .filter("array_distinct(names) = names")
            .drop("lowered")
        )

    def _is_header(self, fields: Sequence[str]) -> Column:
        def any_field_matches(header: str) -> Column:
            # Skip the expensive lower() call for numeric values, which sort below letters of either case.
            lower_bound = min(header[:1], header[:1].upper())
            return reduce(
                or_,
                (
                    (col(field) >= lower_bound) & (lower(field) == header)
                    for field in fields
                ),
            )

        return reduce(and_, map(any_field_matches, self._required()))

    def _required(self) -> list[str]:
        return [
            header for name, header in self.headers.items() if name not in self.optional
        ]

    def _parsed(self, lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Parse ``value`` into fields, keeping other columns. Detect header rows by name, validate and drop them."""
        fields = [f"_{i}" for i in range(len(names))]
        df = _split_lines(lines_df, fields)
        is_expected_header = array(*map(lower, fields)) == lit(list(names))
        header_assertion = assert_true(
            is_expected_header, "The CSV files differ in their headers."
        )
        return df.filter(
            when(self._is_header(fields), header_assertion.isNotNull()).otherwise(True)
        )


def _split_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split lines into fields, using the CSV parser for lines with quotes and a much cheaper comma split otherwise."""
    value = col("value")
    other_cols = lines_df.drop("value").columns
    text = when(value.startswith(BYTE_ORDER_MARK), expr("substr(value, 2)")).otherwise(
        value
    )
    multiline_error = raise_error(
        concat(lit("A quoted value holds a line break: "), text)
    )
    validated_text = when(
        text.rlike(_UNCLOSED_QUOTE_PATTERN), multiline_error
    ).otherwise(text)
    parsed = from_csv(
        validated_text, ", ".join(f"{name} string" for name in fields), WRITE_OPTIONS
    )
    has_quote = value.contains('"')
    split_df = lines_df.filter("trim(value) != ''").select(
        when(has_quote, parsed).alias("_parsed"),
        when(~has_quote, split(text, ",")).alias("_cut"),
        *other_cols,
    )
    tokens = (get("_cut", i) for i in range(len(fields)))
    values = (
        when(token != "", token).otherwise(col("_parsed")[name]).alias(name)
        for name, token in zip(fields, tokens)
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(split_df).select(*values, *other_cols)
    )


# The header names of the dispatch system's export.
DISPATCH_CSV = CsvSource(
    {
        "userid": "userid.keyword: descending",
        "sessionstarttime": "sessionstarttime: descending",
        "sessionendtime": "sessionendtime: descending",
        "routeid": "routeid.keyword: descending",
        "count": "count",
    },
    optional=frozenset({"count"}),
)
GPS_CSV = CsvSource(
    {name: name for name in ("vehicle_no", "latitude", "longitude", "timestamp")}
)
STOPS_CSV = CsvSource({name: name for name in ("lat", "lon", "name", "stop_id")})
ROUTES_CSV = CsvSource(
    {name: name for name in ROUTE_COLUMNS},
    optional=frozenset(ROUTE_COLUMNS) - {"route_id", "seq"},
)
