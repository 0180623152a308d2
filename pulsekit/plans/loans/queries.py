"""Loan queries over a folder of input tables.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds
``bank_branches``, ``bank_customers`` and ``bank_loans`` as Parquet.
Queries that write output do so under a fresh folder in the session's
shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder
from pulsekit.functions.naming import normalize_columns as normalize_names
from pulsekit.operators import joins, reports
from pulsekit.operators.cleaning import CUSTOMER, LOAN, drop_null_keys as drop_keys
from pulsekit.operators.cleaning import fill_defaults as fill
from pulsekit.plans.loans.model import LoanModel, LoanReports
from pulsekit.plans.loans.report_job import REPORT_OUTPUTS, export_reports, run_loan_report
from pulsekit.sources import tables
from pulsekit.sources.csv_reports import read_csv, write_csv

QUALITY_SUMMARY_SCHEMA = (
    "table_name STRING, raw_rows BIGINT, null_key_rows BIGINT, duplicate_keys BIGINT, "
    "clean_rows BIGINT, orphan_customer_loans BIGINT, orphan_branch_loans BIGINT"
)


def _model(spark: SparkSession, data_dir: str) -> LoanModel:
    return LoanModel.from_tables(spark, data_dir)


def _reports(spark: SparkSession, data_dir: str) -> LoanReports:
    return LoanReports(_model(spark, data_dir).master)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch extract under tidy column names."""
    return normalize_names(tables.read_table(spark, data_dir, tables.BRANCHES))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows with a loan, customer and branch id."""
    return drop_keys(normalize_names(tables.read_table(spark, data_dir, tables.LOANS)), LOAN)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an id, missing fields filled with Unknown."""
    customers = normalize_names(tables.read_table(spark, data_dir, tables.CUSTOMERS))
    return fill(drop_keys(customers, CUSTOMER), CUSTOMER)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).duplicate_keys


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).clean_branches


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).clean_customers


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).clean_loans


def orphan_customer_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).orphan_customer_loans


def orphan_branch_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).orphan_branch_loans


def loan_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).loan_customer


def loan_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).master


def master_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.master_row_count(_model(spark, data_dir).master)


def loan_total_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).total_by_branch


def loan_total_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).total_by_customer


def loan_avg_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).avg_by_branch


def loan_avg_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).avg_by_occupation


def loan_total_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).total_by_state


def loan_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loan_share_by_state(_reports(spark, data_dir).total_by_state)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).top_customers


def top_customers_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_labeled(_reports(spark, data_dir).total_by_customer, 10)


def approx_loan_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_loan_quantiles_by_state(_model(spark, data_dir).master)


def approx_distinct_customers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_branch(_model(spark, data_dir).master)


def loan_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = _reports(spark, data_dir)
    return reports.loan_totals_reconcile(
        rep.master, rep.total_by_branch, rep.total_by_customer, rep.total_by_state
    )


def loan_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality summary as CSV, as the report job does, and return what was written."""
    path = f"{new_run_folder(spark, 'loan_report')}/loan_data_quality_summary"
    write_csv(_model(spark, data_dir).quality_summary, path)
    return read_csv(spark, path, QUALITY_SUMMARY_SCHEMA)


def orphan_loan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that no report counts, with the customer and branch ids probably meant.

    The loans are written once, because both lookups and the result read them.
    """
    model = _model(spark, data_dir)
    folder = new_run_folder(spark, "orphan_loans")
    model.orphan_customer_loans.union(model.orphan_branch_loans).distinct().write.parquet(folder)
    loans = spark.read.parquet(folder)
    for key, known in (("customer_id", model.clean_customers), ("branch_id", model.clean_branches)):
        loans = joins.attach(loans, joins.ids_meant(loans, known, key), key)
    both = F.col("matched_customer_id").isNotNull() & F.col("matched_branch_id").isNotNull()
    return loans.select(
        "loan_id", "customer_id", "branch_id", "loan_amount", "matched_customer_id", "matched_branch_id", both.alias("repairable")
    )


def preview_master_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A quick look at ``n`` master rows; which rows is left to Spark."""
    return _model(spark, data_dir).master.limit(n)


def state_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch states written several ways, which split state totals."""
    return reports.state_spelling_variants(_model(spark, data_dir).filled_branches)


def branch_dedupe_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).branch_dedupe_choices


# Column types of each CSV output, used to read an export back.
REPORT_SCHEMAS = {
    "final_table": (
        "branch_id STRING, customer_id STRING, loan_id STRING, loan_amount BIGINT, "
        "first_name STRING, last_name STRING, city STRING, phone_number STRING, "
        "occupation STRING, branch_name STRING, branch_state STRING"
    ),
    "loan_per_customer": (
        "customer_id STRING, loan_id STRING, branch_id STRING, loan_amount BIGINT, "
        "first_name STRING, last_name STRING, city STRING, phone_number STRING, "
        "occupation STRING"
    ),
    "loan_per_branch": "branch_id STRING, branch_name STRING, total_loan_amount BIGINT",
    "loan_per_customer_amount": (
        "customer_id STRING, first_name STRING, last_name STRING, total_loan_amount BIGINT"
    ),
    "avg_loan_per_branch": "branch_id STRING, branch_name STRING, avg_loan_amount DOUBLE",
    "avg_loan_per_occupation": "occupation STRING, avg_loan_amount DOUBLE",
    "loan_per_state": "branch_state STRING, state_total_loan_amount BIGINT",
    "top_5_customers": (
        "customer_id STRING, first_name STRING, last_name STRING, total_loan_amount BIGINT"
    ),
}


def csv_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight CSV outputs; one row per output with its row count."""
    out_dir = new_run_folder(spark, "csv_report_export")
    written = export_reports(_model(spark, data_dir), out_dir)
    counts = [
        read_csv(spark, written[name], REPORT_SCHEMAS[name])
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in REPORT_OUTPUTS
    ]
    return reduce(DataFrame.unionByName, counts)


def loan_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job into a fresh folder; return its master table."""
    out_dir = new_run_folder(spark, "loan_report")
    return run_loan_report(_model(spark, data_dir), out_dir)
