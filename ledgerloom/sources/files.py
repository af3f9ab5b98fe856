"""File sources and sinks: delimited extracts, terminated records, part files, CSV reports.

Every reader takes an explicit schema: inference would turn history text such
as ``000030`` into the number 30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.functions.text import blank_to_null

# A character that never occurs in the data, used to switch CSV quoting off.
NO_QUOTE = "\u0000"


def _header_names(spark: SparkSession, path: str, sep: str) -> list[str]:
    """Column names as written in the first line of the first file."""
    first = spark.read.text(path).limit(1).collect()
    return first[0][0].split(sep) if first else []


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Delimited text with a header whose names may be padded, read under ``schema``.

    Header names are trimmed and matched to the schema by name, so their order
    does not matter. Every file must have the same header; another one ends the
    read instead of swapping columns. Empty fields read as NULL; quoting is off.
    """
    written = _header_names(spark, path, sep)
    names = [name.strip() for name in written]
    by_name = {f.name: f for f in schema.fields}
    missing = [n for n in by_name if n not in names]
    if missing:
        raise ValueError(f"columns missing from the header: {missing}")
    file_schema = StructType([StructField(raw, by_name[n].dataType if n in by_name else StringType())
                              for raw, n in zip(written, names)])
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", NO_QUOTE)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(file_schema)
        .csv(path)
    )
    return df.toDF(*names).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_records(spark: SparkSession, path: str, terminator: str = ";", sep: str = "|",
                 names: list[str] | None = None) -> DataFrame:
    """Text files of ``terminator``-ended records split on ``sep``; blank records dropped.

    Empty fields become NULL; other text is kept exactly. With ``names`` the
    fields become named string columns, else a single ``fields`` array. A record
    with more fields than names is an error.
    """
    raw = spark.read.option("lineSep", terminator).text(path)
    records = raw.where(~F.col("value").rlike(r"^\s*$"))
    fields = F.split(F.col("value"), _regex_quote(sep), -1)
    if names is None:
        return records.select(fields.alias("fields"))
    surplus = F.raise_error(F.concat(F.lit(f"a record has more than {len(names)} fields: "), F.substring("value", 1, 200)))
    checked = records.select(F.when(F.size(fields) > len(names), surplus).otherwise(fields).alias("fields"))
    return checked.select(*[blank_to_null(F.get("fields", F.lit(i))).alias(n) for i, n in enumerate(names)])


def _regex_quote(sep: str) -> str:
    import re

    return re.escape(sep)


def resplit_records(df: DataFrame, col: str, n: int, sep: str = "|", names: list[str] | None = None) -> DataFrame:
    """Break text holding consecutive ``n``-field records with no record break into rows.

    Each text is split on ``sep`` and cut into slices of ``n`` fields; the
    work is per row, so texts are processed in parallel. A short last record
    keeps its fields, the others being NULL; one empty field after a final
    ``sep`` is no record.
    """
    fields = F.split(F.col(col), _regex_quote(sep), -1)
    used = F.when(F.get(fields, F.size(fields) - 1) == "", F.when(F.size(fields) % n == 1 % n, F.size(fields) - 1)
                  .otherwise(F.size(fields))).otherwise(F.size(fields))
    records = F.ceil(used / n).cast("int")
    # Empty text gives no record; sequence() would count down for 0.
    starts = F.when(records > 0, F.sequence(F.lit(0), records - 1)).otherwise(F.array().cast("array<int>"))
    chunks = df.select(fields.alias("_f"), F.explode(starts).alias("_i"))
    rec = F.slice(F.col("_f"), F.col("_i") * n + 1, n)
    names = names or [f"f{i}" for i in range(n)]
    return chunks.select(*[blank_to_null(F.get(rec, i)).alias(name) for i, name in enumerate(names)])


def read_part_files(spark: SparkSession, prefix: str, schema: StructType, fmt: str = "csv",
                    name_glob: str = "*part*", **options) -> DataFrame:
    """Every file under ``prefix`` whose name matches ``name_glob`` (other files ignored)."""
    reader = spark.read.format(fmt).schema(schema).option("pathGlobFilter", name_glob).option("recursiveFileLookup", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(prefix)


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Quotes are doubled and texts go on over line breaks, as other tools write and read them.
CSV_OPTIONS = {"header": "true", "escape": '"', "timestampFormat": CSV_TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An empty text in quotes is read as such, and NULL where nothing stands.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str, n_files: int | None = None, sep: str = ",") -> None:
    """CSV with a header; blanks kept; timestamps with microseconds and offset.

    A text may hold line breaks, so readers cannot split a file: write large tables to many.
    """
    out = df.coalesce(n_files) if n_files else df
    out.write.mode("overwrite").options(**CSV_OPTIONS, sep=sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """What ``write_csv`` or another tool wrote, line breaks and quotes within texts included."""
    return spark.read.options(**CSV_READ_OPTIONS, sep=sep).schema(schema).csv(path)


def consolidate_parts(spark: SparkSession, prefix: str, schema: StructType, dst: str) -> DataFrame:
    """Union every part file under ``prefix`` into exactly one CSV report file with a header.

    One file means one writing task: the consolidated report is the feature,
    so it is meant for report-sized slices, not whole tables.
    """
    parts = read_part_files(spark, prefix, schema, **CSV_READ_OPTIONS)
    write_csv(parts, dst, n_files=1)
    return read_csv(spark, dst, schema)
