"""Scans and sinks: raw feeds, JSON record exports and headered CSV stages.

Every read takes a declared schema, so column pruning and filter pushdown reach
the file scan and nothing is inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from districtlens.config import CSV_NULL_TOKENS
from districtlens.sources.schemas import RAW_SCHEMAS

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as `<name>.parquet` under `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw feed (Parquet) with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "permit_filings")


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "tax_lots")


def read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "transit_stops")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "property_sales")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files of flat JSON records (one object per line) with a declared schema.

    An absent key reads as null; present values keep their text exactly.
    Timestamps without zone are parsed at microsecond precision.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", JSON_TIME_FORMAT)
        .option("dropFieldIfAllNull", "false")
        .json(path)
    )


def write_json_records(df: DataFrame, path: str) -> None:
    """Write flat JSON records, one object per row; null fields are left out."""
    (
        df.write.mode("overwrite")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def write_csv_stage(df: DataFrame, path: str, max_file_rows: int = 500_000) -> None:
    """Write a stage as headered CSV, replacing any earlier copy.

    Text is always quoted so empty strings and surrounding spaces survive; a
    null is an unquoted empty field. Text may hold line breaks, so a file is
    read by one task; `max_file_rows` keeps files small enough for that.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("maxRecordsPerFile", max_file_rows)
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def null_tokens(df: DataFrame, tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Turn the usual missing-value tokens in text columns into null."""
    token_list = [F.lit(t) for t in tokens]
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c.isin(*token_list), F.lit(None).cast(StringType())).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV stage with a declared schema.

    Empty fields and the usual missing-value tokens read as null; text with
    surrounding spaces is kept as it is.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    cleaned = null_tokens(raw, ("",) + CSV_NULL_TOKENS)
    typed = []
    for f in schema.fields:
        c = F.col(f.name)
        if not isinstance(f.dataType, StringType):
            c = c.try_cast(f.dataType)
        typed.append(c.alias(f.name))
    return cleaned.select(*typed)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet stage, replacing the previous one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
