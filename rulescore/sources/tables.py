"""Readers for the intake tables, rule catalogs and survey exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from rulescore.sources.schemas import TABLES

# Times in JSON requests, to the microsecond.
REQUEST_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one intake table with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_json_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read JSON Lines documents (one household, worker or request per line).

    JSON Lines splits across tasks; a single multi-line array would be read by
    one task, so intake at scale should arrive as lines.
    """
    return spark.read.schema(TABLES[name]).json(path)


def parse_request(request: Column, name: str) -> Column:
    """Struct (readable, documents) of a JSON request: an object whose
    ``beneficiaries`` list holds documents of table ``name``.

    Keys may come in any order and unknown ones are ignored; an absent key
    reads as NULL, and true and false as text where an answer is text.  A
    request that isn't valid, or holds a value of the wrong type, is not
    readable and has no documents.
    """
    # The parser stops behind an object, so text that follows the request is
    # only noticed inside of a larger object that goes on after it.
    around = F.concat(F.lit('{"request":['), request, F.lit('],"whole":true}'))
    inner = StructType([StructField("beneficiaries", ArrayType(TABLES[name]))])
    schema = StructType([StructField("request", ArrayType(inner)), StructField("whole", BooleanType()), StructField("_unreadable", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable", "timestampNTZFormat": REQUEST_TIME}

    def judged(found: Column) -> Column:
        one = (F.size(found["request"]) == 1) & found["request"][0].isNotNull()
        readable = F.coalesce(found["_unreadable"].isNull() & found["whole"] & one, F.lit(False))
        return F.struct(readable.alias("readable"), F.when(readable, found["request"][0]["beneficiaries"]).alias("documents"))

    # As an element of a list, the text is parsed once for all that is asked of it.
    return F.transform(F.array(F.from_json(around, schema, options)), judged)[0]


def read_json_requests(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read JSON requests, one object a line: request (its text), readable and documents."""
    requests = spark.read.text(path).filter("trim(value) != ''")
    return requests.select(F.col("value").alias("request"), parse_request(F.col("value"), name).alias("found")).select("request", "found.*")


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a survey CSV export as text columns with trimmed header names.

    Quoted cells may span lines; doubled quotes are escapes; a byte-order mark
    at the start of the header is dropped.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    names = [c.lstrip("﻿").strip() for c in df.columns]
    return df.toDF(*names)


def read_rule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule catalog kept as CSV (one row per criterion).

    Cells may span lines (descriptions, long predicates).  Columns missing
    from the file, such as ``rule_id`` or ``exclusion``, read as NULL; the
    result has the rule table's schema.
    """
    raw = read_survey_csv(spark, path)
    cols = []
    for field in TABLES["rule_criteria"].fields:
        if field.name in raw.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def with_blank_as_null(df: DataFrame) -> DataFrame:
    """Turn blank text cells into NULL, keeping other values as read."""
    return df.select(
        *[
            F.when(F.trim(F.col(f"`{c}`")) != "", F.col(f"`{c}`")).alias(c)
            if t == "string"
            else F.col(f"`{c}`")
            for c, t in df.dtypes
        ]
    )


def merge_header_cells(cells: list[str | None], use_last: bool = True) -> str:
    """One column name from its header cells: the last non-blank cell, or all
    non-blank cells joined by a space."""
    parts = [c.lstrip("﻿").strip() for c in cells if c is not None and c.strip() != ""]
    if not parts:
        return ""
    return parts[-1] if use_last else " ".join(parts)


def read_multi_header_csv(
    spark: SparkSession, path: str, n_headers: int, use_last: bool = True
) -> DataFrame:
    """Read a CSV export whose first ``n_headers`` rows are header rows.

    Column names merge each column's header cells (see merge_header_cells).
    Every file of the export starts with the same header rows, so a folder of
    such files reads as one table.  A later row that happens to equal a header
    row is data and stays.  Cells stay text.
    """
    if n_headers < 1:
        raise ValueError("a CSV export has at least one header row")
    raw = (
        spark.read.option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    headers = raw.take(n_headers)
    if len(headers) < n_headers:
        raise ValueError(f"{path} has fewer than {n_headers} rows")
    names = []
    for i, c in enumerate(raw.columns):
        name = merge_header_cells([h[i] for h in headers], use_last) or c
        names.append(name)
    is_header = F.lit(False)
    for h in headers:
        same = F.lit(True)
        for i, c in enumerate(raw.columns):
            same = same & F.col(c).eqNullSafe(F.lit(h[i]))
        is_header = is_header | same
    # Only rows that look like a header need their place in the file.  A file
    # with cells over several lines is read by one task, which numbers its rows.
    numbered = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row")).filter(is_header)
    first = F.min("_row").over(Window.partitionBy("_file"))
    data = numbered.withColumn("_first", first).filter(F.col("_row") >= F.col("_first") + n_headers).select(*raw.columns)
    return raw.filter(~is_header).union(data).toDF(*names)
