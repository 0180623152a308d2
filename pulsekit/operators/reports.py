"""Loan reports over the master table.

Every report is a grouped aggregate, so Spark aggregates partially before
the shuffle and only one row per group and input partition moves.  Top-k
reports use ``orderBy(...).limit(k)``, which runs as a per-partition top-k
and never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "loan_amount"


def _total(col: str = AMOUNT) -> Column:
    return F.sum(col).cast("long")


def master_row_count(master: DataFrame) -> DataFrame:
    return master.agg(F.count(F.lit(1)).alias("master_rows"))


def loan_total_by_branch(master: DataFrame) -> DataFrame:
    return master.groupBy("branch_id", "branch_name").agg(
        _total().alias("total_loan_amount")
    )


def loan_total_by_customer(master: DataFrame) -> DataFrame:
    """Totals per customer id; names ride along (they depend on the id)."""
    return master.groupBy("customer_id", "first_name", "last_name").agg(
        _total().alias("total_loan_amount")
    )


def loan_avg_by_branch(master: DataFrame) -> DataFrame:
    return master.groupBy("branch_id", "branch_name").agg(
        F.avg(AMOUNT).alias("avg_loan_amount")
    )


def loan_avg_by_occupation(master: DataFrame) -> DataFrame:
    """Mean over loans (not customers); occupations compare exactly."""
    return master.groupBy("occupation").agg(F.avg(AMOUNT).alias("avg_loan_amount"))


def loan_total_by_state(master: DataFrame) -> DataFrame:
    return master.groupBy("branch_state").agg(
        _total().alias("state_total_loan_amount")
    )


def round_ratio_half_away(num: Column, den: Column, scale: int, decimals: int) -> Column:
    """``scale * num / den`` rounded half away from zero, computed exactly.

    Integer arithmetic on 38-digit decimals avoids the double rounding a
    floating-point division would bring; null when ``den`` is 0.
    """
    step = 10**decimals
    n = F.abs(num).cast("decimal(38,0)")
    d = F.abs(den).cast("decimal(38,0)")
    twice = n * F.lit(2 * scale * step) + d
    q = (twice - F.pmod(twice, d * 2)) / (d * 2)
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, sign * q.cast("double") / step)


def loan_share_by_state(state_totals: DataFrame) -> DataFrame:
    """Each state's percentage of the grand total, to one decimal.

    The grand total is a window over the state totals, whose size is bounded
    by the number of distinct states, not by the number of loans.
    """
    grand = F.sum("state_total_loan_amount").over(Window.partitionBy())
    return state_totals.select(
        "branch_state",
        "state_total_loan_amount",
        round_ratio_half_away(F.col("state_total_loan_amount"), grand, 100, 1).alias(
            "share_pct"
        ),
    )


def top_customers(customer_totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest totals, ties to the smaller id, ranked 1..k."""
    order = [F.col("total_loan_amount").desc(), F.col("customer_id").asc()]
    top = customer_totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "first_name",
        "last_name",
        "total_loan_amount",
    )


def top_customers_labeled(customer_totals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers labelled ``"first last"`` for a bar chart."""
    ranked = top_customers(customer_totals, k)
    return ranked.select(
        "rank",
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("label"),
        "total_loan_amount",
    )


def approx_loan_quantiles_by_state(
    master: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, p90 and p99 of loan amount per state.

    ``percentile_approx`` returns amounts that occur in the data, with rank
    error at most ``n / accuracy``; its sketches merge across partitions, so
    a state holding most loans is still aggregated in parallel.
    """
    q = F.percentile_approx(AMOUNT, [0.5, 0.9, 0.99], accuracy)
    return (
        master.groupBy("branch_state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "branch_state",
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_distinct_customers_by_branch(
    master: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Loans and an estimate of distinct borrowers per branch (HyperLogLog++)."""
    loans = F.count(F.lit(1))
    return master.groupBy("branch_id").agg(
        loans.alias("loans"),
        F.least(F.approx_count_distinct("customer_id", rsd), loans).alias("customers"),
    )


def loan_totals_reconcile(
    master: DataFrame,
    branch_totals: DataFrame,
    customer_totals: DataFrame,
    state_totals: DataFrame,
) -> DataFrame:
    """One row comparing the master total with the three report totals.

    The four sums are stacked and pivoted by one global aggregate; identical
    master subplans are shared through exchange reuse.
    """
    parts = (
        master.select(F.lit("master").alias("part"), F.col(AMOUNT).alias("amount"))
        .unionByName(
            branch_totals.select(
                F.lit("branch").alias("part"), F.col("total_loan_amount").alias("amount")
            )
        )
        .unionByName(
            customer_totals.select(
                F.lit("customer").alias("part"),
                F.col("total_loan_amount").alias("amount"),
            )
        )
        .unionByName(
            state_totals.select(
                F.lit("state").alias("part"),
                F.col("state_total_loan_amount").alias("amount"),
            )
        )
    )

    def part_sum(name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)
        ).cast("long")

    totals = parts.agg(
        part_sum("master").alias("master_total"),
        part_sum("branch").alias("branch_total"),
        part_sum("customer").alias("customer_total"),
        part_sum("state").alias("state_total"),
    )
    return totals.withColumn(
        "all_equal",
        (F.col("master_total") == F.col("branch_total"))
        & (F.col("master_total") == F.col("customer_total"))
        & (F.col("master_total") == F.col("state_total")),
    )


def state_spelling_variants(branches: DataFrame) -> DataFrame:
    """Branch states written more than one way (case or surrounding spaces).

    Reports group states by exact text, so ``Texas`` and ``texas `` split one
    state's totals.  One row per spelling of a state that has several:
    ``state_key`` (trimmed, lower-cased), the spelling, and how many branch
    rows use it.
    """
    key = F.lower(F.trim(F.col("branch_state")))
    spellings = (
        branches.where(F.col("branch_state").isNotNull())
        .groupBy(key.alias("state_key"), F.col("branch_state").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("branch_rows"))
    )
    variants = spellings.groupBy("state_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return spellings.join(variants.where(F.col("_spellings") > 1), "state_key").drop("_spellings")
