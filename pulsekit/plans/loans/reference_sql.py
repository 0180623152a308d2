"""Reference SQL for the loan queries, written for DuckDB.

Each constant states, over the raw tables registered as views under their
own names, what the loan query of the same name returns.  Tests compare the
Spark queries with them.
"""

# Cleaned dimensions, cleaned loans, the loan-customer join and the master
# table, shared by the statements below.
CLEAN_TABLES = """
WITH b AS (
    SELECT BRANCH_ID AS branch_id,
           coalesce(BRANCH_NAME, 'Unknown') AS branch_name,
           coalesce(BRANCH_STATE, 'Unknown') AS branch_state
    FROM bank_branches WHERE BRANCH_ID IS NOT NULL
), cb AS (
    SELECT branch_id, branch_name, branch_state FROM (
        SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY branch_name, branch_state) AS rn
        FROM b) WHERE rn = 1
), c AS (
    SELECT customer_id,
           coalesce(first_name, 'Unknown') AS first_name,
           coalesce(last_name, 'Unknown') AS last_name,
           coalesce(city, 'Unknown') AS city,
           coalesce(phone_number, 'Unknown') AS phone_number,
           coalesce(occupation, 'Unknown') AS occupation
    FROM bank_customers WHERE customer_id IS NOT NULL
), cc AS (
    SELECT customer_id, first_name, last_name, city, phone_number, occupation FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY first_name, last_name, city, phone_number, occupation) AS rn
        FROM c) WHERE rn = 1
), lk AS (
    SELECT loan_id, customer_id, branch_id, loan_amount FROM bank_loans
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND branch_id IS NOT NULL
), cl AS (
    SELECT loan_id, customer_id, branch_id, loan_amount FROM (
        SELECT loan_id, customer_id, branch_id, coalesce(loan_amount, 0) AS loan_amount,
               row_number() OVER (PARTITION BY loan_id
                                  ORDER BY customer_id, branch_id, coalesce(loan_amount, 0)) AS rn
        FROM lk) WHERE rn = 1
), lc AS (
    SELECT l.customer_id, l.loan_id, l.branch_id, l.loan_amount,
           c.first_name, c.last_name, c.city, c.phone_number, c.occupation
    FROM cl l JOIN cc c ON l.customer_id = c.customer_id
), m AS (
    SELECT lc.branch_id, lc.customer_id, lc.loan_id, lc.loan_amount, lc.first_name, lc.last_name,
           lc.city, lc.phone_number, lc.occupation, b.branch_name, b.branch_state
    FROM lc JOIN cb b ON lc.branch_id = b.branch_id
), by_customer AS (
    SELECT customer_id, first_name, last_name, CAST(sum(loan_amount) AS BIGINT) AS total_loan_amount
    FROM m GROUP BY customer_id, first_name, last_name
)
"""

NORMALIZED_BRANCH_COLUMNS = """
SELECT BRANCH_ID AS branch_id, BRANCH_NAME AS branch_name, BRANCH_STATE AS branch_state
FROM bank_branches
"""

LOANS_WITH_KEYS = """
SELECT loan_id, customer_id, branch_id, loan_amount FROM bank_loans
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND branch_id IS NOT NULL
"""

CUSTOMERS_FILLED = CLEAN_TABLES + "SELECT * FROM c"

DUPLICATE_KEYS = CLEAN_TABLES + """
SELECT 'branch' AS table_name, branch_id AS key_value, count(*) AS count
FROM b GROUP BY branch_id HAVING count(*) > 1
UNION ALL
SELECT 'customer', customer_id, count(*) FROM c GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'loan', loan_id, count(*) FROM lk GROUP BY loan_id HAVING count(*) > 1
"""

CLEAN_BRANCHES = CLEAN_TABLES + "SELECT * FROM cb"
CLEAN_CUSTOMERS = CLEAN_TABLES + "SELECT * FROM cc"
CLEAN_LOANS = CLEAN_TABLES + "SELECT * FROM cl"

ORPHAN_CUSTOMER_LOANS = CLEAN_TABLES + """
SELECT * FROM cl WHERE NOT EXISTS (SELECT 1 FROM cc WHERE cc.customer_id = cl.customer_id)
"""

ORPHAN_BRANCH_LOANS = CLEAN_TABLES + """
SELECT * FROM cl WHERE NOT EXISTS (SELECT 1 FROM cb WHERE cb.branch_id = cl.branch_id)
"""

LOAN_CUSTOMER = CLEAN_TABLES + "SELECT * FROM lc"
LOAN_MASTER = CLEAN_TABLES + "SELECT * FROM m"
MASTER_ROW_COUNT = CLEAN_TABLES + "SELECT count(*) AS master_rows FROM m"

LOAN_TOTAL_BY_BRANCH = CLEAN_TABLES + """
SELECT branch_id, branch_name, CAST(sum(loan_amount) AS BIGINT) AS total_loan_amount
FROM m GROUP BY branch_id, branch_name
"""

LOAN_TOTAL_BY_CUSTOMER = CLEAN_TABLES + "SELECT * FROM by_customer"

LOAN_AVG_BY_BRANCH = CLEAN_TABLES + """
SELECT branch_id, branch_name, avg(loan_amount) AS avg_loan_amount
FROM m GROUP BY branch_id, branch_name
"""

LOAN_AVG_BY_OCCUPATION = CLEAN_TABLES + """
SELECT occupation, avg(loan_amount) AS avg_loan_amount FROM m GROUP BY occupation
"""

LOAN_TOTAL_BY_STATE = CLEAN_TABLES + """
SELECT branch_state, CAST(sum(loan_amount) AS BIGINT) AS state_total_loan_amount
FROM m GROUP BY branch_state
"""

LOAN_SHARE_BY_STATE = CLEAN_TABLES + """
, s AS (SELECT branch_state, CAST(sum(loan_amount) AS BIGINT) AS t FROM m GROUP BY branch_state)
, g AS (SELECT CAST(sum(t) AS HUGEINT) AS g FROM s)
SELECT branch_state, t AS state_total_loan_amount,
       CASE WHEN g = 0 THEN NULL
            ELSE sign(t) * ((2000 * abs(CAST(t AS HUGEINT)) + abs(g)) // (2 * abs(g))) / 10.0
       END AS share_pct
FROM s, g
"""

TOP_CUSTOMERS = CLEAN_TABLES + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_loan_amount DESC, customer_id) AS INTEGER) AS rank,
           customer_id, first_name, last_name, total_loan_amount
    FROM by_customer) WHERE rank <= 5
"""

TOP_CUSTOMERS_LABELED = CLEAN_TABLES + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_loan_amount DESC, customer_id) AS INTEGER) AS rank,
           customer_id, first_name || ' ' || last_name AS label, total_loan_amount
    FROM by_customer) WHERE rank <= 10
"""

LOAN_TOTALS_RECONCILE = CLEAN_TABLES + """
, t AS (
    SELECT (SELECT coalesce(CAST(sum(loan_amount) AS BIGINT), 0) FROM m) AS master_total,
           (SELECT coalesce(CAST(sum(x) AS BIGINT), 0) FROM
                (SELECT sum(loan_amount) AS x FROM m GROUP BY branch_id, branch_name)) AS branch_total,
           (SELECT coalesce(CAST(sum(total_loan_amount) AS BIGINT), 0) FROM by_customer) AS customer_total,
           (SELECT coalesce(CAST(sum(x) AS BIGINT), 0) FROM
                (SELECT sum(loan_amount) AS x FROM m GROUP BY branch_state)) AS state_total
)
SELECT master_total, branch_total, customer_total, state_total,
       master_total = branch_total AND master_total = customer_total AND master_total = state_total AS all_equal
FROM t
"""

LOAN_DATA_QUALITY_SUMMARY = CLEAN_TABLES + """
, prof AS (
    SELECT 'branch' AS table_name,
           (SELECT count(*) FROM bank_branches) AS raw_rows,
           (SELECT count(*) FROM bank_branches WHERE BRANCH_ID IS NULL) AS null_key_rows,
           (SELECT count(*) FROM (SELECT branch_id FROM b GROUP BY branch_id HAVING count(*) > 1)) AS duplicate_keys,
           (SELECT count(*) FROM cb) AS clean_rows,
           CAST(NULL AS BIGINT) AS orphan_customer_loans, CAST(NULL AS BIGINT) AS orphan_branch_loans
    UNION ALL
    SELECT 'customer',
           (SELECT count(*) FROM bank_customers),
           (SELECT count(*) FROM bank_customers WHERE customer_id IS NULL),
           (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY customer_id HAVING count(*) > 1)),
           (SELECT count(*) FROM cc), NULL, NULL
    UNION ALL
    SELECT 'loan',
           (SELECT count(*) FROM bank_loans),
           (SELECT count(*) FROM bank_loans
             WHERE loan_id IS NULL OR customer_id IS NULL OR branch_id IS NULL),
           (SELECT count(*) FROM (SELECT loan_id FROM lk GROUP BY loan_id HAVING count(*) > 1)),
           (SELECT count(*) FROM cl),
           (SELECT count(*) FROM cl WHERE NOT EXISTS (SELECT 1 FROM cc WHERE cc.customer_id = cl.customer_id)),
           (SELECT count(*) FROM cl WHERE NOT EXISTS (SELECT 1 FROM cb WHERE cb.branch_id = cl.branch_id))
)
SELECT * FROM prof
"""

BRANCH_DEDUPE_CHOICES = CLEAN_TABLES + """
SELECT branch_id, branch_name, branch_state, kept FROM (
    SELECT branch_id, branch_name, branch_state,
           row_number() OVER (PARTITION BY branch_id ORDER BY branch_name, branch_state) = 1 AS kept,
           count(*) OVER (PARTITION BY branch_id) AS n
    FROM b) WHERE n > 1
"""

CSV_REPORT_ROW_COUNTS = CLEAN_TABLES + """
SELECT 'final_table' AS report, count(*) AS rows FROM m
UNION ALL SELECT 'loan_per_customer', count(*) FROM lc
UNION ALL SELECT 'loan_per_branch', count(*) FROM (SELECT DISTINCT branch_id, branch_name FROM m)
UNION ALL SELECT 'loan_per_customer_amount', count(*) FROM by_customer
UNION ALL SELECT 'avg_loan_per_branch', count(*) FROM (SELECT DISTINCT branch_id, branch_name FROM m)
UNION ALL SELECT 'avg_loan_per_occupation', count(*) FROM (SELECT DISTINCT occupation FROM m)
UNION ALL SELECT 'loan_per_state', count(*) FROM (SELECT DISTINCT branch_state FROM m)
UNION ALL SELECT 'top_5_customers', least(count(*), 5) FROM by_customer
"""

STATE_SPELLING_VARIANTS = CLEAN_TABLES + """
, sp AS (
    SELECT lower(trim(branch_state, ' ')) AS state_key, branch_state AS spelling, count(*) AS branch_rows
    FROM b GROUP BY 1, 2
)
SELECT state_key, spelling, branch_rows FROM sp
WHERE state_key IN (SELECT state_key FROM sp GROUP BY state_key HAVING count(*) > 1)
"""

def _id_meant(key: str, known: str) -> str:
    folded = "translate(trim({}, ' ' || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"""coalesce(
        (SELECT min(k.{key}) FROM {known} k WHERE k.{key} = o.{key}),
        (SELECT CASE WHEN count(*) = 1 THEN min(k.{key}) END FROM {known} k
         WHERE {folded.format(f'k.{key}')} = {folded.format(f'o.{key}')}))"""


ORPHAN_LOANS_REPAIRED = CLEAN_TABLES + f"""
, matched AS (
    SELECT o.*, {_id_meant('customer_id', 'cc')} AS matched_customer_id, {_id_meant('branch_id', 'cb')} AS matched_branch_id
    FROM cl o WHERE o.loan_id NOT IN (SELECT loan_id FROM m)
)
SELECT loan_id, customer_id, branch_id, loan_amount, matched_customer_id, matched_branch_id,
       matched_customer_id IS NOT NULL AND matched_branch_id IS NOT NULL AS repairable
FROM matched
"""

# Query name -> reference statement.
BY_QUERY = {
    "normalize_columns": NORMALIZED_BRANCH_COLUMNS,
    "drop_null_keys": LOANS_WITH_KEYS,
    "fill_defaults": CUSTOMERS_FILLED,
    "duplicate_keys": DUPLICATE_KEYS,
    "clean_branches": CLEAN_BRANCHES,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_loans": CLEAN_LOANS,
    "orphan_customer_loans": ORPHAN_CUSTOMER_LOANS,
    "orphan_branch_loans": ORPHAN_BRANCH_LOANS,
    "loan_customer": LOAN_CUSTOMER,
    "loan_master": LOAN_MASTER,
    "loan_report_batch": LOAN_MASTER,
    "master_row_count": MASTER_ROW_COUNT,
    "loan_total_by_branch": LOAN_TOTAL_BY_BRANCH,
    "loan_total_by_customer": LOAN_TOTAL_BY_CUSTOMER,
    "loan_avg_by_branch": LOAN_AVG_BY_BRANCH,
    "loan_avg_by_occupation": LOAN_AVG_BY_OCCUPATION,
    "loan_total_by_state": LOAN_TOTAL_BY_STATE,
    "loan_share_by_state": LOAN_SHARE_BY_STATE,
    "top_customers": TOP_CUSTOMERS,
    "top_customers_labeled": TOP_CUSTOMERS_LABELED,
    "loan_totals_reconcile": LOAN_TOTALS_RECONCILE,
    "loan_data_quality_summary": LOAN_DATA_QUALITY_SUMMARY,
    "branch_dedupe_choices": BRANCH_DEDUPE_CHOICES,
    "csv_report_export": CSV_REPORT_ROW_COUNTS,
    "state_spelling_variants": STATE_SPELLING_VARIANTS,
    "orphan_loan_repair": ORPHAN_LOANS_REPAIRED,
}
