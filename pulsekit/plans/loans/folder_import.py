"""Loading loans from a folder of CSV files that different offices write their own way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.sources.tables import FILE_NAME, LOAN_SCHEMA, is_unreadable, read_csv_text, whole_number


def import_loan_folder(spark: SparkSession, folder: str, quarantine: str, multi_line: bool = False) -> DataFrame:
    """The readable loans of ``folder``; lines with unreadable amounts go to ``quarantine``.

    Each file's columns are found by its own header, and other columns are left
    out.  A file that lacks one stops the job before anything is written.  An
    absent amount is null; only text that spells no whole number is unreadable,
    and is kept in the table ``quarantine`` with the name of its file.
    """
    lines = read_csv_text(spark, folder, LOAN_SCHEMA, multi_line).select("loan_id", "customer_id", "branch_id", "loan_amount", FILE_NAME)
    unreadable = is_unreadable(F.col("loan_amount"))
    lines.where(unreadable).withColumnRenamed("loan_amount", "amount_text").write.format("parquet").saveAsTable(quarantine)
    return lines.where(~unreadable).withColumn("loan_amount", whole_number(F.col("loan_amount"))).drop(FILE_NAME)
