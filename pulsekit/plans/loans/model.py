"""The loan star schema, from raw extracts to the master table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.naming import normalize_columns
from pulsekit.operators import cleaning, joins, reports
from pulsekit.operators.cleaning import BRANCH, CUSTOMER, LOAN
from pulsekit.sources import tables


@dataclass
class LoanModel:
    """Cleaned dimensions, audits and the master table of one set of extracts.

    ``branches``, ``customers`` and ``loans`` are raw extracts; their column
    names are normalised on construction.  The cleaned branch dimension is
    broadcast to the joins only when the raw extract has at most
    ``max_broadcast_rows`` rows (checked on first use); otherwise, or when
    ``max_broadcast_rows`` is None, the planner chooses the join strategy.
    """

    branches: DataFrame
    customers: DataFrame
    loans: DataFrame
    max_broadcast_rows: int | None = joins.DEFAULT_BROADCAST_ROWS

    def __post_init__(self) -> None:
        self.branches = normalize_columns(self.branches)
        self.customers = normalize_columns(self.customers)
        self.loans = normalize_columns(self.loans)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS,
    ) -> "LoanModel":
        """Load the three extracts from ``data_dir``."""
        return cls(
            branches=tables.read_table(spark, data_dir, tables.BRANCHES),
            customers=tables.read_table(spark, data_dir, tables.CUSTOMERS),
            loans=tables.read_table(spark, data_dir, tables.LOANS),
            max_broadcast_rows=max_broadcast_rows,
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        branches_path: str,
        customers_path: str,
        loans_path: str,
        max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS,
        multi_line: bool = False,
    ) -> "LoanModel":
        """Load the three extracts from headered CSV files.

        Columns are read with declared types (ids and phone numbers as text,
        amounts as 64-bit integers), so no inference pass runs and leading
        zeros survive.  They are found by header name; extra columns are kept.
        ``multi_line`` allows line breaks inside quoted fields.
        """
        return cls(
            branches=tables.read_csv_table(spark, branches_path, tables.BRANCH_SCHEMA, multi_line=multi_line),
            customers=tables.read_csv_table(spark, customers_path, tables.CUSTOMER_SCHEMA, multi_line=multi_line),
            loans=tables.read_csv_table(spark, loans_path, tables.LOAN_SCHEMA, multi_line=multi_line),
            max_broadcast_rows=max_broadcast_rows,
        )

    @cached_property
    def broadcast_branches(self) -> bool:
        """Whether the branch extract is proven small enough to broadcast."""
        if self.max_broadcast_rows is None:
            return False
        return joins.within_rows(self.branches, self.max_broadcast_rows)

    # -- cleaning -----------------------------------------------------------
    @cached_property
    def loans_with_keys(self) -> DataFrame:
        return cleaning.drop_null_keys(self.loans, LOAN)

    @cached_property
    def filled_customers(self) -> DataFrame:
        return cleaning.fill_defaults(cleaning.drop_null_keys(self.customers, CUSTOMER), CUSTOMER)

    @cached_property
    def filled_branches(self) -> DataFrame:
        return cleaning.fill_defaults(cleaning.drop_null_keys(self.branches, BRANCH), BRANCH)

    @cached_property
    def clean_branches(self) -> DataFrame:
        return cleaning.keep_first_per_key(self.filled_branches, BRANCH.key, BRANCH.order)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.keep_first_per_key(self.filled_customers, CUSTOMER.key, CUSTOMER.order)

    @cached_property
    def clean_loans(self) -> DataFrame:
        filled = cleaning.fill_defaults(self.loans_with_keys, LOAN)
        return cleaning.keep_first_per_key(filled, LOAN.key, LOAN.order)

    # -- audits ---------------------------------------------------------------
    @cached_property
    def duplicate_keys(self) -> DataFrame:
        return (
            cleaning.duplicate_keys(self.filled_branches, BRANCH)
            .unionByName(cleaning.duplicate_keys(self.filled_customers, CUSTOMER))
            .unionByName(cleaning.duplicate_keys(self.loans_with_keys, LOAN))
        )

    @cached_property
    def orphan_customer_loans(self) -> DataFrame:
        return joins.orphans(
            self.clean_loans, self.clean_customers, "customer_id", hot_source=self.loans_with_keys
        )

    @cached_property
    def orphan_branch_loans(self) -> DataFrame:
        return joins.orphans(
            self.clean_loans,
            self.clean_branches,
            "branch_id",
            self.broadcast_branches,
            hot_source=self.loans_with_keys,
        )

    @cached_property
    def branch_dedupe_choices(self) -> DataFrame:
        return cleaning.dedupe_choices(self.filled_branches, BRANCH)

    @cached_property
    def quality_summary(self) -> DataFrame:
        """One audit row per extract: raw, null-key, duplicated and clean counts."""
        return self.quality_summary_with(self.orphan_customer_loans, self.orphan_branch_loans)

    def quality_summary_with(self, orphan_customers: DataFrame, orphan_branches: DataFrame) -> DataFrame:
        """The quality summary, taking the two orphan audits as given.

        Per-extract profiles and the loan orphan counts are stacked and merged
        by table name, one small aggregation with no join.
        """
        orphan_cols = ("orphan_customer_loans", "orphan_branch_loans")
        parts = [
            cleaning.key_profile(raw, entity).select(
                F.lit(entity.name).alias("table_name"),
                "*",
                *[F.lit(None).cast("long").alias(c) for c in orphan_cols],
            )
            for entity, raw in ((BRANCH, self.branches), (CUSTOMER, self.customers), (LOAN, self.loans))
        ]
        orphans = (
            orphan_customers.select(F.lit(1).alias("_c"), F.lit(None).cast("int").alias("_b"))
            .unionByName(
                orphan_branches.select(F.lit(None).cast("int").alias("_c"), F.lit(1).alias("_b"))
            )
            .agg(
                F.count("_c").alias("orphan_customer_loans"),
                F.count("_b").alias("orphan_branch_loans"),
            )
        )
        parts.append(orphans.select(F.lit(LOAN.name).alias("table_name"), *orphan_cols))
        stacked = parts[0]
        for part in parts[1:]:
            stacked = stacked.unionByName(part, allowMissingColumns=True)
        values = ["raw_rows", "null_key_rows", "duplicate_keys", "clean_rows", *orphan_cols]
        return stacked.groupBy("table_name").agg(*[F.max(c).alias(c) for c in values])

    # -- joins ----------------------------------------------------------------
    @cached_property
    def loan_customer(self) -> DataFrame:
        """Hot customers (counted on the keyed raw loans) are salted in the join."""
        return joins.attach(
            self.clean_loans, self.clean_customers, "customer_id", hot_source=self.loans_with_keys
        )

    @cached_property
    def master(self) -> DataFrame:
        return joins.attach(
            self.loan_customer,
            self.clean_branches,
            "branch_id",
            self.broadcast_branches,
            hot_source=self.loans_with_keys,
        )


@dataclass
class LoanReports:
    """The reports computed from one master table."""

    master: DataFrame

    @cached_property
    def total_by_branch(self) -> DataFrame:
        return reports.loan_total_by_branch(self.master)

    @cached_property
    def total_by_customer(self) -> DataFrame:
        return reports.loan_total_by_customer(self.master)

    @cached_property
    def avg_by_branch(self) -> DataFrame:
        return reports.loan_avg_by_branch(self.master)

    @cached_property
    def avg_by_occupation(self) -> DataFrame:
        return reports.loan_avg_by_occupation(self.master)

    @cached_property
    def total_by_state(self) -> DataFrame:
        return reports.loan_total_by_state(self.master)

    @cached_property
    def top_customers(self) -> DataFrame:
        return reports.top_customers(self.total_by_customer, 5)
