"""The master table and the loan reports, kept up to date delivery by delivery.

Only loans that a delivery can touch are cleaned and joined again: those it
holds, and those whose customer or branch it holds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.plans.loans.model import LoanModel, LoanReports
from pulsekit.plans.parallel import run_together
from pulsekit.sources.catalog import path_exists, rewrite_table

REPORTS = ("total_by_branch", "total_by_customer", "avg_by_branch", "avg_by_occupation", "total_by_state", "top_customers")


@dataclass
class LoanStore:
    """All deliveries so far in ``folder``; ``loan_master`` and the reports as tables of ``database``.

    The folder must be storage that the whole cluster shares.
    """

    spark: SparkSession
    folder: str
    database: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def take_in(self, delivery: str, branches: DataFrame, customers: DataFrame, loans: DataFrame) -> DataFrame:
        """Add the extracts of a delivery and return the loans whose master row changes.

        Each row has loan_id, change (``added``, ``removed`` or ``changed``) and
        the loan's amount and branch state before and after.  ``delivery`` names
        the delivery: one taken in before is not stored again and changes
        nothing, so a run that failed can simply be repeated.
        """
        new = LoanModel(branches, customers, loans)
        self._store(delivery, new)
        held = LoanModel(*[self._held(name) for name in ("branches", "customers", "loans")])
        run = f"{self.folder}/runs/{uuid.uuid4().hex}"
        ids = self._written(f"{run}/loan_ids", _touched(new, held.loans))
        held.loans = self._written(f"{run}/loans", held.loans.join(ids, "loan_id", "left_semi"))
        after = self._written(f"{run}/master", held.master)

        master = self.table("loan_master")
        if self.spark.catalog.tableExists(master):
            before = self.spark.table(master)
            changes = _changes(before.join(ids, "loan_id", "left_semi"), after)
            rows = before.join(ids, "loan_id", "left_anti").unionByName(after)
        else:
            changes, rows = _changes(after.limit(0), after), after
        changes = self._written(f"{run}/changes", changes)  # before the table they compare with is replaced
        self._publish("loan_master", rows)
        # Also without changes: an earlier run may have failed between the master and its reports.
        reports = LoanReports(self.spark.table(master))
        run_together([lambda name=name: self._publish(name, getattr(reports, name)) for name in REPORTS])
        return changes

    def _store(self, delivery: str, new: LoanModel) -> None:
        for name in ("branches", "customers", "loans"):
            path = f"{self.folder}/deliveries/{name}/delivery={delivery}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                # Rows left by a failed write may come twice; cleaning keeps one.
                getattr(new, name).write.mode("append").parquet(path)

    def _held(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/deliveries/{name}").drop("delivery")

    def _written(self, path: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _publish(self, name: str, rows: DataFrame) -> None:
        if self.spark.catalog.tableExists(self.table(name)):
            rewrite_table(self.spark, self.table(name), rows)
        else:
            rows.write.format("parquet").saveAsTable(self.table(name))


def _touched(new: LoanModel, held_loans: DataFrame) -> DataFrame:
    """Ids of loans that the new extracts hold or that refer to a customer or branch in them."""
    return (
        new.loans.select("loan_id")
        .union(held_loans.join(new.customers, "customer_id", "left_semi").select("loan_id"))
        .union(held_loans.join(new.branches, "branch_id", "left_semi").select("loan_id"))
        .where("loan_id IS NOT NULL")
        .distinct()
    )


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loans whose master rows differ in any column or exist on one side only."""
    whole = F.struct(*before.columns)
    both = before.select("loan_id", whole.alias("before")).join(
        after.select("loan_id", whole.alias("after")), "loan_id", "full_outer"
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "loan_id",
        change.alias("change"),
        F.col("before.loan_amount").alias("amount_before"),
        F.col("after.loan_amount").alias("amount_after"),
        F.col("before.branch_state").alias("state_before"),
        F.col("after.branch_state").alias("state_after"),
    )
