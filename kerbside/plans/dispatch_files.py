"""Parsing of manually submitted dispatch files, whose headers vary from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, get, lit, regexp_replace, size, split

from kerbside.functions.parsing import parse_csv_line
from kerbside.operators.joins import with_pushdown_barrier
from kerbside.plans.ingest import cast_dispatch
from kerbside.sources.csv_files import BYTE_ORDER_MARK, DISPATCH_CSV


def parse_file_headers(files: DataFrame) -> DataFrame:
    """Split files into ``lines``, parse ``header`` into ``names``, and set ``usable`` if all required columns exist."""
    required = [
        header
        for name, header in DISPATCH_CSV.headers.items()
        if name not in DISPATCH_CSV.optional
    ]
    lines = split(regexp_replace("body", rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n")
    with_header = with_pushdown_barrier(
        files.select("file_id", lines.alias("lines"))
    ).withColumn("header", get("lines", 0))
    with_names = with_pushdown_barrier(
        with_header.withColumn("names", parse_csv_line("lower(header)"))
    )
    return with_names.withColumn(
        "usable", size(array_except(lit(required), "names")).eqNullSafe(0)
    )


def parse_data_lines(headers: DataFrame) -> DataFrame:
    """Parse each data line of the usable files into a typed row, with its ``status`` and raw ``line``."""
    position_exprs = ", ".join(
        f"int(array_position(names, '{header}')) AS {name}"
        for name, header in DISPATCH_CSV.headers.items()
    )
    lines = (
        headers.filter("usable")
        .selectExpr(
            "file_id",
            "header",
            "lines",
            "size(names) AS width",
            f"struct({position_exprs}) AS place",
        )
        .selectExpr(
            "file_id", "header", "width", "place", "posexplode(lines) AS (index, line)"
        )
        .filter("line NOT IN ('', header)")
    )
    parsed_lines = with_pushdown_barrier(
        lines.withColumn("fields", parse_csv_line("line"))
    )
    raw_records = parsed_lines.selectExpr(
        "*", "size(fields) <=> width AS ok"
    ).selectExpr(
        "file_id",
        "index + 1 AS line_no",
        "IF(ok, 'ok', 'malformed') AS status",
        *(
            f"IF(ok, get(fields, place.{name} - 1), NULL) AS {name}"
            for name in DISPATCH_CSV.headers
        ),
        "line",
    )
    return cast_dispatch(
        raw_records, keep=["file_id", "line_no", "status", "line"]
    ).select(*raw_records.columns)
