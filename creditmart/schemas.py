"""Table names, schemas and value bounds for the lender's exports and the stores built from them."""

from collections.abc import Mapping

# Source exports, identified by file stem.
LOANS = "lms_loan_daily"
LOAN_REDELIVERY = "lms_loan_redelivery"
ATTRIBUTES = "features_attributes"
FINANCIALS = "features_financials"
FINANCIALS_UPDATE = "features_financials_update"
CLICKSTREAM = "feature_clickstream"
DELIVERIES = "landing_files"

# The silver table that holds each customer's latest clickstream row.
LATEST_CLICKS = "feature_clickstream_last"
# The silver tables joined to build the feature store, in output column order.
CUSTOMER_JOIN_TABLES = (FINANCIALS, ATTRIBUTES, LATEST_CLICKS)

LOAN_TYPES = {
    "loan_id": "string",
    "customer_id": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}
BRONZE_LOAN_TYPES = dict.fromkeys(LOAN_TYPES, "string") | {"snapshot_month": "date"}
SILVER_LOAN_TYPES = LOAN_TYPES | {
    "mob": "int",
    "installments_missed": "int",
    "first_missed_date": "date",
    "dpd": "int",
}
LABEL_TYPES = {
    "loan_id": "string",
    "customer_id": "string",
    "label": "int",
    "label_def": "string",
    "snapshot_date": "date",
}

CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))
CLICKSTREAM_TYPES = {
    "customer_id": "string",
    **dict.fromkeys(CLICK_MEASURES, "int"),
    "snapshot_date": "date",
}

ATTRIBUTE_COLUMNS = ("customer_id", "name", "age", "ssn", "occupation", "snapshot_date")
PII_COLUMNS = ("name", "ssn")
SILVER_ATTRIBUTE_COLUMNS = tuple(
    name for name in ATTRIBUTE_COLUMNS if name not in PII_COLUMNS
)
MAX_AGE = 130

FINANCIAL_COLUMNS = (
    "customer_id",
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "type_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "credit_mix",
    "outstanding_debt",
    "credit_utilization_ratio",
    "credit_history_age",
    "payment_of_min_amount",
    "total_emi_per_month",
    "amount_invested_monthly",
    "payment_behaviour",
    "monthly_balance",
    "snapshot_date",
)
FREE_TEXT_COLUMNS = ("type_of_loan", "credit_history_age")
SILVER_FINANCIAL_COLUMNS = (
    *(name for name in FINANCIAL_COLUMNS if name not in FREE_TEXT_COLUMNS),
    "credit_history_age_num",
)

# Numeric financial columns, grouped by cleaning rule. Count columns map to their maximum plausible value.
INCOME_COLUMNS = ("annual_income", "monthly_inhand_salary")
COUNT_BOUNDS = {
    "num_bank_accounts": 20,
    "num_credit_card": 20,
    "interest_rate": 50,
    "num_of_loan": 10,
    "delay_from_due_date": 365,
    "num_of_delayed_payment": 50,
    "num_credit_inquiries": 50,
}
AMOUNT_COLUMNS = (
    "changed_credit_limit",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
NUMERIC_FINANCIALS = (
    *INCOME_COLUMNS,
    *COUNT_BOUNDS,
    *AMOUNT_COLUMNS,
    "credit_history_age_num",
)

# Categorical columns are encoded in the feature store. Financial rows missing any required category are dropped.
ATTRIBUTE_CATEGORIES = ("occupation",)
FINANCIAL_CATEGORIES = ("credit_mix", "payment_of_min_amount", "payment_behaviour")
REQUIRED_CATEGORIES = ("credit_mix", "payment_behaviour")
CATEGORIES = (*ATTRIBUTE_CATEGORIES, *FINANCIAL_CATEGORIES)

FEATURES = tuple(
    name
    for name in (*SILVER_FINANCIAL_COLUMNS, *SILVER_ATTRIBUTE_COLUMNS, *CLICK_MEASURES)
    if name not in ("customer_id", "snapshot_date")
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORIES)

# Required columns for each of the four main exports.
SOURCE_COLUMNS = {
    LOANS: tuple(LOAN_TYPES),
    ATTRIBUTES: ATTRIBUTE_COLUMNS,
    FINANCIALS: FINANCIAL_COLUMNS,
    CLICKSTREAM: tuple(CLICKSTREAM_TYPES),
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark type names."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
