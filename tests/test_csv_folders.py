"""CSV folders whose files differ in their headers, and amounts that are no numbers."""

from __future__ import annotations

import pytest

from pulsekit.plans.loans.folder_import import import_loan_folder
from pulsekit.sources.catalog import create_database
from pulsekit.sources.tables import LOAN_SCHEMA, read_csv_table


def write(folder, **files: str) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


FIRST = "loan_id,customer_id,branch_id,loan_amount\nL1,C1,B1,5\nL2,C2,B2,6.0\nL3,C3,B3,\n"
SWAPPED = "Branch-ID,loan_amount,note,LOAN_ID,customer id\nB4,7,late,L4,C4\n"


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    loans = read_csv_table(spark, write(tmp_path / "two parts", a=FIRST, b=SWAPPED), LOAN_SCHEMA)
    assert sorted(map(tuple, loans.collect())) == [
        ("L1", "C1", "B1", 5, None), ("L2", "C2", "B2", 6, None), ("L3", "C3", "B3", None, None), ("L4", "C4", "B4", 7, "late")
    ]


def test_file_without_a_column_stops_the_load(spark, tmp_path):
    folder = write(tmp_path / "in", a=FIRST, b="loan_id,customer_id,loan_amount\nL5,C5,1\n")
    with pytest.raises(ValueError, match="branch_id"):
        read_csv_table(spark, folder, LOAN_SCHEMA)
    with pytest.raises(ValueError, match="branch_id"):
        import_loan_folder(spark, folder, "never_written")
    assert not spark.catalog.tableExists("never_written")


@pytest.mark.parametrize("amount", ['"1,000"', "n/a", "6.5", "1e3", "99999999999999999999"])
def test_unreadable_amount_is_never_lost(spark, tmp_path, amount):
    folder = write(tmp_path / "in", a=FIRST, b=f"loan_id,customer_id,branch_id,loan_amount\nL9,C9,B9,{amount}\n")
    with pytest.raises(Exception, match="no whole number"):
        read_csv_table(spark, folder, LOAN_SCHEMA).collect()
    database = create_database(spark, f"quarantine_{tmp_path.name.replace('-', '_')}", str(tmp_path / "tables"))
    assert import_loan_folder(spark, folder, f"{database}.lines").count() == 3
    kept = spark.table(f"{database}.lines").collect()
    assert [(r["loan_id"], r["amount_text"], r["file_name"].endswith("/b.csv")) for r in kept] == [("L9", amount.strip('"'), True)]
