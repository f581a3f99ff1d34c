"""Shared steps of the corpus jobs: reading a text column, writing a table that outlives its executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text``, a null text read as empty; other columns are left out."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of what
    came before, and several readers share one computation.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_place() -> Column:
    """The place of a row in a table of Parquet files written by Spark, as one number.

    It is the number of the file, then that of the row in the file: no two rows share it, and it
    follows the order in which the rows were written. Only a scan of such files has it.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-([0-9]+)-", 1).cast("long")
    part = F.regexp_extract(name, r"-c([0-9]+)\.", 1).cast("long")
    return task * F.lit(1 << 43) + part * F.lit(1 << 32) + F.col("_metadata.row_index")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
