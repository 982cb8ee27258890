"""Domain constants of the loan-default workflow.

Operators take column names as arguments; these values are the defaults a
caller gets when nothing else is supplied.  They describe the public
consumer-loan schema the library was built for (one row per loan with
status, grade, income and delinquency fields).
"""

from __future__ import annotations

from dataclasses import dataclass

# Repayment figures known only after origination; a model must not see them.
LEAKAGE_COLUMNS = (
    "paid_total",
    "paid_principal",
    "paid_interest",
    "paid_late_fees",
    "balance",
)

# Loan statuses that count as a default outcome.
DEFAULT_STATUSES = (
    "Charged Off",
    "Late (31-120 days)",
    "Late (16-30 days)",
)

# Statuses with a known outcome: the defaults plus a fully repaid loan.
KNOWN_OUTCOME_STATUSES = (
    "Charged Off",
    "Late (31-120 days)",
    "Late (16-30 days)",
    "Fully Paid",
)

# Statuses of loans still running, whose outcome is unknown.
OPEN_STATUSES = ("Current", "In Grace Period")

# Every status the loan book knows.
ALL_STATUSES = (
    "Current",
    "Fully Paid",
    "Charged Off",
    "Late (31-120 days)",
    "Late (16-30 days)",
    "In Grace Period",
)

# Joint-application columns, filled on every row (numbers with 0, text with "0").
JOINT_COLUMNS = (
    "annual_income_joint",
    "debt_to_income_joint",
    "verification_income_joint",
)

# Months-since columns: null means the event never happened, filled with 999.
MONTHS_SINCE_COLUMNS = (
    "months_since_last_delinq",
    "months_since_90d_late",
    "months_since_last_credit_inquiry",
)
NEVER_SENTINEL = 999.0

# Presence flags taken from months-since columns before they are filled.
PRESENCE_FLAGS = (
    ("ever_delinquent", "months_since_last_delinq"),
    ("ever_90d_late", "months_since_90d_late"),
)

# Ordinal rank of the credit grade: A best (1) to G worst (7).
GRADE_RANKS = (("A", 1), ("B", 2), ("C", 3), ("D", 4), ("E", 5), ("F", 6), ("G", 7))

# Nominal columns one-hot encoded, in output order.
NOMINAL_COLUMNS = (
    "homeownership",
    "verified_income",
    "loan_purpose",
    "application_type",
    "verification_income_joint",
    "initial_listing_status",
    "disbursement_method",
)

# Free-text and high-cardinality columns the model does not use.
HIGH_CARDINALITY_COLUMNS = ("emp_title", "sub_grade", "issue_month", "state")

# Columns filled with their exact cohort median.
MEDIAN_COLUMNS = ("emp_length", "debt_to_income")

# Columns where a missing count means zero.
ZERO_FILL_COLUMNS = ("num_accounts_120d_past_due",)

# Text columns of the loan book checked for cardinality before encoding.
TEXT_COLUMNS = (
    "emp_title",
    "state",
    "homeownership",
    "verified_income",
    "verification_income_joint",
    "loan_purpose",
    "application_type",
    "grade",
    "sub_grade",
    "issue_month",
    "loan_status",
    "initial_listing_status",
    "disbursement_method",
)

# Category columns whose values should be clean codes.
CATEGORY_COLUMNS = (
    "state",
    "homeownership",
    "verified_income",
    "verification_income_joint",
    "loan_purpose",
    "application_type",
    "grade",
    "loan_status",
    "initial_listing_status",
    "disbursement_method",
)

# The missing-value tokens of the usual CSV readers: a field that is exactly one
# of these is null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LABEL = "default"
KEY = "loan_id"
STATUS = "loan_status"


@dataclass(frozen=True)
class FeatureConfig:
    """Column roles for feature building; defaults follow the loan-book schema."""

    key: str = KEY
    label: str = LABEL
    status: str = STATUS
    leakage: tuple[str, ...] = LEAKAGE_COLUMNS
    default_statuses: tuple[str, ...] = DEFAULT_STATUSES
    keep_statuses: tuple[str, ...] = KNOWN_OUTCOME_STATUSES
    application_type: str = "application_type"
    joint_value: str = "joint"
    joint_columns: tuple[str, ...] = JOINT_COLUMNS
    presence_flags: tuple[tuple[str, str], ...] = PRESENCE_FLAGS
    months_since: tuple[str, ...] = MONTHS_SINCE_COLUMNS
    sentinel: float = NEVER_SENTINEL
    grade: str = "grade"
    grade_ranks: tuple[tuple[str, int], ...] = GRADE_RANKS
    nominal: tuple[str, ...] = NOMINAL_COLUMNS
    high_cardinality: tuple[str, ...] = HIGH_CARDINALITY_COLUMNS
    median: tuple[str, ...] = MEDIAN_COLUMNS
    zero_fill: tuple[str, ...] = ZERO_FILL_COLUMNS
    max_levels: int = 1000


@dataclass(frozen=True)
class ForestConfig:
    """Random-forest settings: 200 bootstrapped Gini trees, class-balanced, seed 42.

    Depth and bins are bounded, unlike an unpruned single-machine forest; deep
    trees make every MLlib iteration ship larger node statistics.
    """

    num_trees: int = 200
    max_depth: int = 8
    max_bins: int = 32
    seed: int = 42
    test_share: float = 0.2
    min_instances_per_node: int = 1
    subsampling_rate: float = 1.0
    # Partitions of the training rows; None derives them from the number of rows.
    train_partitions: int | None = None
    # Memory for node statistics per pass: more nodes split per pass over the data.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_FOREST = ForestConfig()
