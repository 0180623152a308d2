"""Edge cases of loan cleaning, joins and reports on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.naming import normalize_columns, normalize_name
from pulsekit.operators import reports
from pulsekit.plans.loans.model import LoanModel, LoanReports
from pulsekit.plans.loans.queries import REPORT_SCHEMAS
from pulsekit.sources import tables
from pulsekit.sources.csv_reports import read_csv, write_csv

BRANCH_COLS = "BRANCH_ID STRING, BRANCH_NAME STRING, BRANCH_STATE STRING"
CUSTOMER_COLS = (
    "customer_id STRING, first_name STRING, last_name STRING, city STRING, "
    "phone_number STRING, occupation STRING"
)
LOAN_COLS = "loan_id STRING, customer_id STRING, branch_id STRING, loan_amount BIGINT"


def model(spark, branches, customers, loans) -> LoanModel:
    return LoanModel(
        spark.createDataFrame(branches, BRANCH_COLS),
        spark.createDataFrame(customers, CUSTOMER_COLS),
        spark.createDataFrame(loans, LOAN_COLS),
    )


def test_name_normalisation():
    assert normalize_name(" Loan-Amount ") == "loan_amount"
    assert normalize_name("A - B") == "a___b"
    assert normalize_name("camelCase") == "camelcase"


def test_colliding_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` INT, `a-b` INT")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_null_amount_counts_as_zero_in_average(spark):
    m = model(
        spark,
        [("B1", "North", "Ohio")],
        [("C1", "Ann", "Lee", "X", "1", "Nurse")],
        [("L1", "C1", "B1", 100), ("L2", "C1", "B1", None)],
    )
    row = reports.loan_avg_by_branch(m.master).collect()[0]
    assert row.avg_loan_amount == 50.0


def test_orphan_branch_loan_stays_in_customer_join_only(spark):
    m = model(
        spark,
        [("B1", "North", "Ohio")],
        [("C1", "Ann", "Lee", "X", "1", "Nurse")],
        [("L1", "C1", "B1", 5), ("L2", "C1", "B9", 7), ("L3", "c1", "B1", 9)],
    )
    assert {r.loan_id for r in m.orphan_branch_loans.collect()} == {"L2"}
    assert {r.loan_id for r in m.orphan_customer_loans.collect()} == {"L3"}
    assert {r.loan_id for r in m.loan_customer.collect()} == {"L1", "L2"}
    assert {r.loan_id for r in m.master.collect()} == {"L1"}


def test_conflicting_duplicates_keep_smallest_row(spark):
    m = model(
        spark,
        [("B1", "Zeta", "Ohio"), ("B1", "Alpha", "Utah"), ("B1", None, "Iowa"), (None, "X", "Y")],
        [("C1", "Bo", None, None, None, None), ("C1", "Al", "Z", "Q", "9", "Cook")],
        [("L1", "C2", "B1", 5), ("L1", "C1", "B1", 7), ("L2", None, "B1", 1)],
    )
    assert [tuple(r) for r in m.clean_branches.collect()] == [("B1", "Alpha", "Utah")]
    assert [tuple(r) for r in m.clean_customers.collect()] == [("C1", "Al", "Z", "Q", "9", "Cook")]
    assert [tuple(r) for r in m.clean_loans.collect()] == [("L1", "C1", "B1", 7)]
    dups = {(r.table_name, r.key_value, r["count"]) for r in m.duplicate_keys.collect()}
    assert dups == {("branch", "B1", 3), ("customer", "C1", 2), ("loan", "L1", 2)}
    choices = m.branch_dedupe_choices.collect()
    assert len(choices) == 3 and sum(r.kept for r in choices) == 1


def test_exact_copies_keep_one_kept_flag(spark):
    m = model(spark, [("B1", "A", "S"), ("B1", "A", "S"), ("B1", "B", "S")], [], [])
    kept = sorted((r.branch_name, r.kept) for r in m.branch_dedupe_choices.collect())
    assert kept == [("A", False), ("A", True), ("B", False)]


def test_quality_summary_law(spark):
    m = model(
        spark,
        [("B1", "A", "S"), ("B1", "B", "S"), (None, "C", "S")],
        [("C1", "A", "B", "C", "D", "E")],
        [("L1", "C1", "B1", 1), ("L1", "C1", "B1", 1), ("L2", "C9", "B1", 2), (None, "C1", "B1", 3)],
    )
    rows = {r.table_name: r for r in m.quality_summary.collect()}
    for r in rows.values():
        surplus = r.raw_rows - r.null_key_rows - r.clean_rows
        assert surplus >= r.duplicate_keys
    assert rows["loan"].orphan_customer_loans == 1
    assert rows["loan"].orphan_branch_loans == 0
    assert rows["branch"].orphan_customer_loans is None


def test_top_k_tie_keeps_lower_id(spark):
    totals = spark.createDataFrame(
        [(f"C{i}", "F", "L", 100 - i) for i in range(4)] + [("C9", "F", "L", 96), ("C5", "F", "L", 96)],
        "customer_id STRING, first_name STRING, last_name STRING, total_loan_amount BIGINT",
    )
    top = [(r["rank"], r.customer_id) for r in reports.top_customers(totals, 5).collect()]
    assert top == [(1, "C0"), (2, "C1"), (3, "C2"), (4, "C3"), (5, "C5")]


def test_share_rounds_half_away_from_zero(spark):
    states = spark.createDataFrame(
        [("A", 1), ("B", 7), ("C", 1992)], "branch_state STRING, state_total_loan_amount BIGINT"
    )
    shares = {r.branch_state: r.share_pct for r in reports.loan_share_by_state(states).collect()}
    assert shares == {"A": 0.1, "B": 0.4, "C": 99.6}
    zero = spark.createDataFrame([("A", 0)], "branch_state STRING, state_total_loan_amount BIGINT")
    assert reports.loan_share_by_state(zero).collect()[0].share_pct is None


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up customer rows with commas, quotes, padding, tabs, accents and empty text.
    rows = [
        ("C1", 'Ann, "Jr"', " padded ", "Zürich", "", "\tTeacher"),
        ("C2", "Unknown", "O'Neil", "new\nline", "007", " "),
        ("C3", None, "back\\slash", '"', "", "x"),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_COLS)
    path = str(tmp_path / "customers")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, CUSTOMER_COLS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_reports_reconcile(spark, small_dir):
    m = LoanModel.from_tables(spark, small_dir)
    rep = LoanReports(m.master)
    row = reports.loan_totals_reconcile(
        rep.master, rep.total_by_branch, rep.total_by_customer, rep.total_by_state
    ).collect()[0]
    assert row.all_equal and row.master_total > 0


def test_report_schemas_match_reports(spark, small_dir):
    rep = LoanReports(LoanModel.from_tables(spark, small_dir).master)
    ddl = {f.name: f.dataType.simpleString() for f in rep.total_by_customer.schema.fields}
    assert ddl == {"customer_id": "string", "first_name": "string", "last_name": "string",
                   "total_loan_amount": "bigint"}
    assert "total_loan_amount BIGINT" in REPORT_SCHEMAS["loan_per_customer_amount"]


def test_approximate_reports_within_bounds(spark, mid_dir):
    master = LoanModel.from_tables(spark, mid_dir).master
    exact = master.groupBy("branch_id").agg(F.countDistinct("customer_id").alias("d")).collect()
    exact = {r.branch_id: r.d for r in exact}
    for r in reports.approx_distinct_customers_by_branch(master).collect():
        assert abs(r.customers - exact[r.branch_id]) <= 0.05 * exact[r.branch_id]
        assert r.customers <= r.loans
    amounts = {}
    for r in master.select("branch_state", "loan_amount").collect():
        amounts.setdefault(r.branch_state, []).append(r.loan_amount)
    for r in reports.approx_loan_quantiles_by_state(master).collect():
        values = sorted(amounts[r.branch_state])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be a value of the state"
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_csv_extracts_give_the_same_master(spark, small_dir, tmp_path):
    from pulsekit.sources import tables

    paths = {}
    for name in (tables.BRANCHES, tables.CUSTOMERS, tables.LOANS):
        paths[name] = str(tmp_path / name)
        write_csv(tables.read_table(spark, small_dir, name), paths[name])
    from_csv = LoanModel.from_csv(spark, paths[tables.BRANCHES], paths[tables.CUSTOMERS], paths[tables.LOANS])
    from_parquet = LoanModel.from_tables(spark, small_dir)
    assert from_csv.branches.columns == ["branch_id", "branch_name", "branch_state"]
    assert sorted(map(tuple, from_csv.master.collect())) == sorted(map(tuple, from_parquet.master.collect()))


def test_cleaning_is_idempotent_and_ignores_partitioning(spark, odd_dir):
    from pulsekit.operators import cleaning

    m = LoanModel.from_tables(spark, odd_dir)
    once = m.clean_customers
    twice = cleaning.clean(once, cleaning.CUSTOMER)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    shuffled = LoanModel(m.branches.repartition(5), m.customers.repartition(3), m.loans.repartition(11))
    for attr in ("master", "duplicate_keys", "quality_summary"):
        a = sorted(map(tuple, getattr(m, attr).collect()), key=str)
        b = sorted(map(tuple, getattr(shuffled, attr).collect()), key=str)
        assert a == b, attr


def test_hot_keys_keep_whole_results(spark):
    # Made-up extracts: one customer holds a third of all loans, one loan id a third of all rows.
    loans = [(f"L{i}", "C1" if i % 3 == 0 else f"C{i % 50 + 2}", f"B{i % 4}", i) for i in range(3000)]
    loans += [("LHOT", f"C{k % 50 + 2}", "B1", k) for k in range(1500)]
    customers = [(f"C{i}", "F", "L", "X", "1", "Nurse") for i in range(1, 60)]
    branches = [(f"B{i}", f"Branch {i}", "Ohio") for i in range(4)]
    m = model(spark, branches, customers, loans)
    totals = {r.customer_id: r.total_loan_amount for r in reports.loan_total_by_customer(m.master).collect()}
    assert totals["C1"] == sum(i for i in range(3000) if i % 3 == 0)
    hot = [r for r in m.clean_loans.collect() if r.loan_id == "LHOT"]
    assert hot == [("LHOT", "C10", "B1", 8)]
    assert m.master.count() == 3001
    # The same join with keys of over 100 rows split between tasks.
    from pulsekit.operators import joins

    split = joins.attach(m.clean_loans, m.clean_customers, "customer_id", task_rows=100)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, m.loan_customer.collect()))
    known = m.clean_customers.where("customer_id <> 'C1'")
    orphans = joins.orphans(m.clean_loans, known, "customer_id", task_rows=100)
    assert orphans.count() == 1000 and orphans.where("customer_id <> 'C1'").isEmpty()


def test_exported_csv_reads_back_exactly(spark, odd_dir, tmp_path):
    from pulsekit.plans.loans import queries
    from pulsekit.plans.loans.report_job import export_reports

    model = LoanModel.from_tables(spark, odd_dir)
    written = export_reports(model, str(tmp_path / "export"))
    rep = LoanReports(model.master)
    expected = {
        "final_table": model.master,
        "loan_per_customer": model.loan_customer,
        "loan_per_branch": rep.total_by_branch,
        "loan_per_customer_amount": rep.total_by_customer,
        "avg_loan_per_branch": rep.avg_by_branch,
        "avg_loan_per_occupation": rep.avg_by_occupation,
        "loan_per_state": rep.total_by_state,
        "top_5_customers": rep.top_customers.drop("rank"),
    }
    for name, df in expected.items():
        back = read_csv(spark, written[name], queries.REPORT_SCHEMAS[name])
        assert back.columns == df.columns, name
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str), name


def test_csv_inference_reads_typed_columns(spark, tmp_path):
    from pulsekit.sources.tables import read_csv_table

    # Made-up branch extract with an upper-case header, as delivered.
    path = tmp_path / "branches.csv"
    path.write_text('BRANCH_ID,BRANCH_NAME,BRANCH_STATE,OPENED\nB00001,"North, Old",Ohio,1999\n', encoding="utf-8")
    df = normalize_columns(read_csv_table(spark, str(path), infer=True))
    assert df.columns == ["branch_id", "branch_name", "branch_state", "opened"]
    assert dict(df.dtypes)["opened"] == "int"
    assert df.collect()[0].branch_name == "North, Old"


def test_hot_keys_are_bounded_and_sized(spark):
    from pyspark.sql import functions as F

    from pulsekit.operators.joins import hot_keys

    # Made-up rows: key "k0" holds half, nine keys 5% each, 1000 keys share the rest.
    n = 40_000
    df = spark.range(n).select(
        F.when(F.col("id") < n // 2, F.lit("k0"))
        .when(F.col("id") < n // 2 + 9 * n // 20, F.concat(F.lit("h"), (F.col("id") % 9).cast("string")))
        .otherwise(F.concat(F.lit("c"), (F.col("id") % 1000).cast("string")))
        .alias("key")
    )
    hot = {r.key: r._salts for r in hot_keys(df, "key", 900).collect()}
    assert set(hot) == {"k0"} | {f"h{i}" for i in range(9)}
    assert hot["k0"] == 23 and all(hot[f"h{i}"] == 3 for i in range(9))
    uniform = spark.range(n).select((F.col("id") % 1000).cast("string").alias("key"))
    assert hot_keys(uniform, "key", 900).count() == 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text("Loan-Id,branch_id,note,customer_id,loan_amount\nL1,B1,extra,C1,5\nL2,B2,,C2,\n")
    rows = tables.read_csv_table(spark, str(path), tables.LOAN_SCHEMA)
    assert rows.columns == ["loan_id", "customer_id", "branch_id", "loan_amount", "note"]
    assert [tuple(r) for r in rows.collect()] == [("L1", "C1", "B1", 5, "extra"), ("L2", "C2", "B2", None, None)]
    with pytest.raises(ValueError, match="customer_id"):
        path.write_text("loan_id,branch_id,loan_amount\nL1,B1,5\n")
        tables.read_csv_table(spark, str(path), tables.LOAN_SCHEMA)
