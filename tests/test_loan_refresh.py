"""Taking in deliveries one by one gives what all rows at once give."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder
from pulsekit.plans.loans.model import LoanModel, LoanReports
from pulsekit.plans.loans.refresh import REPORTS, LoanStore
from pulsekit.sources import tables
from pulsekit.sources.catalog import create_database


@pytest.fixture
def store(spark):
    folder = new_run_folder(spark, "loan_refresh_test")
    return LoanStore(spark, folder, create_database(spark, f"loans_{folder.rsplit('/', 1)[-1]}", f"{folder}/tables"))


def rows(df, columns=None) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


@pytest.mark.parametrize("table_set", ["small_dir", "odd_dir"])
def test_deliveries_add_up(spark, request, store, table_set):
    data_dir = request.getfixturevalue(table_set)
    extracts = [tables.read_table(spark, data_dir, name) for name in (tables.BRANCHES, tables.CUSTOMERS, tables.LOANS)]
    for part in (0, 1, 1):
        changes = store.take_in(f"part-{part}", *[df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == part) for df in extracts])
    assert changes.isEmpty()
    assert spark.read.parquet(f"{store.folder}/deliveries/loans").count() == extracts[2].count()
    master = LoanModel(*extracts).master
    assert rows(spark.table(store.table("loan_master")), master.columns) == rows(master)
    for name in REPORTS:
        assert rows(spark.table(store.table(name))) == rows(getattr(LoanReports(master), name))


def test_orphan_loan_appears_with_its_customer(spark, store):
    branches = spark.createDataFrame([("b", "Main", "Ohio")], tables.BRANCH_SCHEMA)
    customers = spark.createDataFrame([("c", "Ann", "Lee", "Rome", "1", "cook")], tables.CUSTOMER_SCHEMA)
    loans = spark.createDataFrame([("l", "c", "b", 5)], tables.LOAN_SCHEMA)
    assert store.take_in("monday", branches, customers.limit(0), loans).isEmpty()
    added = store.take_in("tuesday", branches.limit(0), customers, loans.limit(0))
    assert rows(added) == Counter([("l", "added", None, 5, None, "Ohio")])
    # An earlier name wins over Main, and with it another state.
    moved = store.take_in("friday", branches.select("BRANCH_ID", F.lit("East").alias("BRANCH_NAME"), F.lit("Utah").alias("BRANCH_STATE")), customers.limit(0), loans.limit(0))
    assert rows(moved) == Counter([("l", "changed", 5, 5, "Ohio", "Utah")])
