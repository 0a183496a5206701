"""File sources and sinks: text lines, delimited text with a declared schema,
catalog tables over delimited folders, filtered folder scans, and the common
columnar and row formats.

Every reader takes a declared schema; nothing is inferred, so a scan can prune
columns and push filters to the files, and a drifted file fails loudly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import ensure_checkpoint_dir

# Microsecond timestamps with an explicit offset, so text formats keep instants exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# In CSV round trips a null field is written as this marker (the Hive convention),
# so that null, the empty text and the text 'null' all read back as they were.
CSV_NULL = "\\N"

_CSV_EXACT = {
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "header": True,
}

FORMATS = ("parquet", "orc", "json", "csv")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's reliable checkpoint folder, for outputs
    that later stages of the same job read back."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line (column ``value``)."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def write_lines(df: DataFrame, path: str, columns: list[str], sep: str = " ", mode: str = "errorifexists") -> None:
    """Write each row as one UTF-8 line: ``columns`` joined by ``sep``, no header,
    no quoting. Null fields are written as empty text."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Delimited text bound by position to ``schema``. ``mode`` is ``FAILFAST``
    (a bad record fails the job) or ``PERMISSIVE`` (bad fields read as null)."""
    return (
        spark.read.schema(schema)
        .option("sep", sep).option("header", header).option("mode", mode)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "errorifexists") -> None:
    (df.write.mode(mode).option("sep", sep).option("header", header)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def declare_delimited_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, sep: str = ";", header: bool = True
) -> DataFrame:
    """Register a catalog table over a folder of delimited text files and return it.

    The table is external: dropping it leaves the files alone. A name that is taken
    is an error, and the table there stays as it is."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv "
        f"OPTIONS (sep '{sep}', header '{str(header).lower()}', mode 'FAILFAST') LOCATION '{path}'"
    )
    return spark.table(name)


def read_filtered_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType,
    glob: str | None = None,
    min_bytes: int = 0,
    skip_hidden: bool = True,
) -> DataFrame:
    """Read only files whose name matches ``glob``, that do not start with a dot or
    underscore (when ``skip_hidden``), and hold at least ``min_bytes`` bytes.

    The name filter is applied while listing; the size filter uses the hidden
    ``_metadata`` column, which Spark evaluates per file before reading rows.
    Spark itself always skips names starting with ``.`` or ``_``; with
    ``skip_hidden=False`` they are still skipped, since the file index never lists them."""
    reader = spark.read.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    kept = df.where(F.col("_metadata.file_size") >= min_bytes)
    return kept.select(*[F.col(f"`{f.name}`") for f in schema.fields],
                       F.col("_metadata.file_name").alias("file_name"))


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Write ``df`` in one of :data:`FORMATS`; text formats keep microsecond instants,
    and CSV has a header."""
    writer = df.write.mode(mode).format(fmt)
    if fmt in ("json", "csv"):
        writer = writer.option("timestampFormat", TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer = writer.options(**_CSV_EXACT)
    writer.save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read back what :func:`write_format` wrote, with the declared schema."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt in ("json", "csv"):
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    if fmt == "csv":
        reader = reader.options(**_CSV_EXACT).option("emptyValue", "").option("mode", "FAILFAST")
    return reader.load(path)


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None,
               **options: str) -> DataFrame:
    """Scan a folder in any built-in format (``parquet``, ``orc``, ``json``, ``csv``,
    ``text``, ``binaryFile``) with a declared schema where the format takes one."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None and fmt not in ("text", "binaryFile"):
        reader = reader.schema(schema)
    return reader.load(path)


def read_values(spark: SparkSession, path: str, dtype: str, line_sep: str = "\n") -> DataFrame:
    """Delimiter-separated primitive values (one per record) cast to ``dtype``;
    values that do not fit read as null."""
    return read_lines(spark, path, line_sep).select(F.trim("value").try_cast(dtype).alias("value"))


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """A Hadoop SequenceFile of writable keys and values as a two-column frame."""
    return spark.sparkContext.sequenceFile(path).toDF([key, value])


#: Number types from narrow to wide; a value of one fits into those after it.
WIDENING = ("tinyint", "smallint", "int", "bigint", "decimal(20,0)"), ("float", "double"), ("tinyint", "smallint", "int", "double")


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both, so that files of either can be read with it."""
    if a == b:
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merged_schema([a, b])
    for types in WIDENING:
        places = [types.index(t.simpleString()) if t.simpleString() in types else -1 for t in (a, b)]
        if min(places) >= 0:
            return (a, b)[places.index(max(places))]
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        return T.DecimalType(min(38, scale + max(a.precision - a.scale, b.precision - b.scale)), scale)
    raise ValueError(f"no type holds both {a.simpleString()} and {b.simpleString()}")


def merged_schema(schemas: list[T.StructType]) -> T.StructType:
    """All columns of several schemas, each in its widest type, in order of first appearance."""
    fields: dict[str, T.DataType] = {}
    for schema in schemas:
        for field in schema:
            fields[field.name] = wider_type(fields[field.name], field.dataType) if field.name in fields else field.dataType
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def read_evolved(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read Parquet folders as one table although columns were added or widened between them.

    Each folder has one schema. Rows of older folders are null in columns that came later."""
    return spark.read.schema(merged_schema([spark.read.parquet(folder).schema for folder in folders])).parquet(*folders)
