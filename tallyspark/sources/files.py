"""Delimited, CSV and keyed-JSON sources, and the TSV and keyed-JSON sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def delimited_table(lines: DataFrame, sep: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Headerless positional records split on the literal ``sep`` (no quoting).

    Field i becomes column i of ``schema``; a missing field is NULL, an empty text field
    stays empty, a number that does not parse is NULL, extra fields are ignored.
    """
    import re

    parts = F.split(F.col("line"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.select(*keep, *cols)


def read_csv_table(spark: SparkSession, path: str, types: dict[str, str] | None = None,
                   infer: bool = True, multi_line: bool = False) -> DataFrame:
    """CSV with a header row; column names come from the header.

    With ``types`` (name to Spark type) columns are typed from the header's names without
    a pass over the data; otherwise types are inferred (a full extra pass on large input).
    Empty fields are NULL; a quote inside a quoted field is doubled. ``df.columns`` exposes the names
    read from the header. Set ``multi_line`` if quoted fields may hold line breaks: each file is
    then read by one task.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("escape", '"')
    if multi_line:
        reader = reader.option("multiLine", "true").option("lineSep", "\n")  # a given separator keeps carriage returns in texts
    if types:
        header = reader.csv(path).columns
        return reader.schema(", ".join(f"`{n}` {types.get(n, 'string')}" for n in header)).csv(path)
    return reader.option("inferSchema", str(infer).lower()).csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV that ``read_csv_table`` reads back as it was, but for empty texts, which become NULL."""
    def plain(name: str, kind: str) -> Column:  # as text, a time has a fraction of a second only where there is one
        return F.col(name).cast("string").alias(name) if kind.startswith("timestamp") else F.col(name)

    df.select(*[plain(*c) for c in df.dtypes]).write.mode("overwrite").options(
        header="true", escape='"', emptyValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


def _text_of(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def write_tsv(df: DataFrame, path: str, single_file: bool = False, order_by: list[Column] | None = None) -> None:
    """Overwrite ``path`` with headerless tab-separated lines of ``df``'s columns.

    NULL is written as the empty string. With ``single_file`` one task sorts all
    rows by ``order_by``, spilling to disk if needed, and writes one file; without it the
    rows are sorted across the cluster and every task writes its own part file.
    """
    lines = df.select(F.concat_ws("\t", *[_text_of(F.col(c)) for c in df.columns]).alias("value"), *df.columns)
    if order_by and not single_file:
        lines = lines.orderBy(*order_by)
    out = lines.select("value")
    if single_file:
        out = lines.repartition(1).sortWithinPartitions(*order_by).select("value") if order_by else out.repartition(1)
    out.write.mode("overwrite").text(path)


def write_keyed_json(df: DataFrame, key: str, value: str, path: str) -> None:
    """Overwrite ``path`` with ``JSON(key)<TAB>JSON(value)`` lines."""
    def as_json(c: str) -> Column:
        return F.to_json(F.col(c).cast("variant"))

    df.select(F.concat(as_json(key), F.lit("\t"), as_json(value)).alias("value")).write.mode("overwrite").text(path)


def keyed_json_table(lines: DataFrame, key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """``key, value`` decoded from ``JSON<TAB>JSON`` lines (column ``line``)."""
    pieces = F.split(F.col("line"), "\t", 2)
    return lines.select(
        F.try_variant_get(F.try_parse_json(F.get(pieces, 0)), "$", key_type).alias("key"),
        F.try_variant_get(F.try_parse_json(F.get(pieces, 1)), "$", value_type).alias("value"),
    )
