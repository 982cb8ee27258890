"""Column names and Spark types of the stored loan tables."""

from __future__ import annotations

# loan_book columns in table order, with their Spark type names.
LOAN_BOOK_RAW_COLUMNS = (
    ("loan_id", "bigint"),
    ("extract_date", "timestamp"),
    ("loaded_at", "timestamp"),
    ("emp_title", "string"),
    ("emp_length", "double"),
    ("state", "string"),
    ("homeownership", "string"),
    ("annual_income", "double"),
    ("verified_income", "string"),
    ("debt_to_income", "double"),
    ("annual_income_joint", "double"),
    ("verification_income_joint", "string"),
    ("debt_to_income_joint", "double"),
    ("months_since_last_delinq", "double"),
    ("months_since_90d_late", "double"),
    ("months_since_last_credit_inquiry", "double"),
    ("num_accounts_120d_past_due", "double"),
    ("num_accounts_30d_past_due", "bigint"),
    ("loan_purpose", "string"),
    ("application_type", "string"),
    ("loan_amount", "bigint"),
    ("term", "bigint"),
    ("interest_rate", "double"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("issue_month", "string"),
    ("loan_status", "string"),
    ("initial_listing_status", "string"),
    ("disbursement_method", "string"),
    ("balance", "double"),
    ("paid_total", "double"),
    ("paid_principal", "double"),
    ("paid_interest", "double"),
    ("paid_late_fees", "double"),
)

LOAN_BOOK_COLUMNS = LOAN_BOOK_RAW_COLUMNS

# Columns of a loan extract record: every loan_book column but loaded_at.
EXTRACT_COLUMNS = tuple((n, t) for n, t in LOAN_BOOK_RAW_COLUMNS if n != "loaded_at")
