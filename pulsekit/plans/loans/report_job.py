"""The batch loan job: clean, audit, join, report and export.

Intermediate tables are staged as Parquet inside the output folder and read
back, so the deduplication shuffles run once instead of once per report,
and a lost executor only recomputes the stage it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import joins
from pulsekit.plans.loans.model import LoanModel, LoanReports
from pulsekit.plans.parallel import run_together
from pulsekit.sources.csv_reports import write_csv

# CSV outputs of the report export, by folder name.
REPORT_OUTPUTS = (
    "final_table",
    "loan_per_customer",
    "loan_per_branch",
    "loan_per_customer_amount",
    "avg_loan_per_branch",
    "avg_loan_per_occupation",
    "loan_per_state",
    "top_5_customers",
)


@dataclass
class StagedLoans:
    """Cleaned tables written once and read back for every later step."""

    spark: SparkSession
    folder: str
    branches: DataFrame
    customers: DataFrame
    loans: DataFrame
    broadcast_branches: bool

    @classmethod
    def write(cls, model: LoanModel, folder: str) -> "StagedLoans":
        spark = model.loans.sparkSession
        frames = {
            "clean_branches": model.clean_branches,
            "clean_customers": model.clean_customers,
            "clean_loans": model.clean_loans,
        }
        paths = {name: f"{folder}/{name}" for name in frames}
        broadcast = model.broadcast_branches
        run_together(
            [
                (lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path))
                for name, df in frames.items()
            ]
        )
        return cls(
            spark=spark,
            folder=folder,
            branches=spark.read.parquet(paths["clean_branches"]),
            customers=spark.read.parquet(paths["clean_customers"]),
            loans=spark.read.parquet(paths["clean_loans"]),
            broadcast_branches=broadcast,
        )

    def persist(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under the staging folder and read it back."""
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def export_reports(model: LoanModel, out_dir: str) -> dict[str, str]:
    """Write the two joins and six reports as headered CSV folders.

    Returns the folder of each output by report name.  Every output is
    replaced on a rerun.
    """
    staged = StagedLoans.write(model, f"{out_dir}/_staging")
    return _export_from_staged(staged, out_dir)


def _export_from_staged(
    staged: StagedLoans, out_dir: str, extra: dict[str, DataFrame] | None = None
) -> dict[str, str]:
    loan_customer = staged.persist(
        joins.attach(staged.loans, staged.customers, "customer_id"), "loan_customer"
    )
    master = staged.persist(
        joins.attach(loan_customer, staged.branches, "branch_id", staged.broadcast_branches),
        "master",
    )
    rep = LoanReports(master)
    frames = {
        "final_table": master,
        "loan_per_customer": loan_customer,
        "loan_per_branch": rep.total_by_branch,
        "loan_per_customer_amount": rep.total_by_customer,
        "avg_loan_per_branch": rep.avg_by_branch,
        "avg_loan_per_occupation": rep.avg_by_occupation,
        "loan_per_state": rep.total_by_state,
        "top_5_customers": rep.top_customers.drop("rank"),
    }
    frames.update(extra or {})
    written = {name: f"{out_dir}/{name}" for name in frames}
    run_together([(lambda name=name: write_csv(frames[name], written[name])) for name in frames])
    return {name: written[name] for name in REPORT_OUTPUTS}


def run_loan_report(model: LoanModel, out_dir: str) -> DataFrame:
    """Run the whole batch job and return the written master table.

    Writes, under ``out_dir``: the duplicate-key and orphan audits, the data
    quality summary, the loan-customer join and master table, and the six
    reports, all as headered CSV.  Audit findings are written, never raised.
    """
    staged = StagedLoans.write(model, f"{out_dir}/_staging")
    orphan_customers = joins.orphans(staged.loans, staged.customers, "customer_id")
    orphan_branches = joins.orphans(
        staged.loans, staged.branches, "branch_id", staged.broadcast_branches
    )
    audits = {
        "audit_duplicate_keys": model.duplicate_keys,
        "audit_orphan_customer_loans": orphan_customers,
        "audit_orphan_branch_loans": orphan_branches,
        "loan_data_quality_summary": model.quality_summary_with(orphan_customers, orphan_branches),
    }
    _export_from_staged(staged, out_dir, audits)
    return staged.spark.read.parquet(f"{out_dir}/_staging/master")
