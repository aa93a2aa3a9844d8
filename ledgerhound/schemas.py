"""Schemas of the bank's tables, as mappings of column name to Spark type, and the defaults shared by all jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

TRAIN_MONTH = 202412
TEST_MONTH = 202501
DEFAULT_THRESHOLD = 0.5
SEED = 42

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# The grain of the feature and risk tables.
ACCOUNT_MONTH = ["data_month", "acct_nbr"]

TRANSACTIONS = {
    "tx_seq": "bigint",
    "data_month": "int",
    "acct_nbr": "string",
    "cust_id": "string",
    "tx_date": "int",
    "tx_time": "int",
    "drcr": "int",
    "tx_amt": MONEY,
    "pb_bal": MONEY,
    "own_trans_acct": "string",
    "own_trans_id": "string",
    "channel_code": "int",
    "trn_code": "int",
    "branch_no": "string",
    "emp_no": "string",
    "mb_check": "int",
    "eb_check": "int",
    "same_number_ip": "int",
    "same_number_uuid": "int",
    "day_of_week": "string",
}
ACCOUNTS = {
    "acct_nbr": "string",
    "data_month": "int",
    "cust_id": "string",
    "cancel_no_contact": "int",
    "is_digital": "int",
    "acct_open_dt": "int",
}
CUSTOMERS = {
    "cust_id": "string",
    "data_month": "int",
    "aum_amt": MONEY,
    "date_of_birth": "int",
    "yearlyincomelevel": "int",
    "cnty_cd": "int",
}
TABLES = {
    "bank_txns": TRANSACTIONS,
    "bank_accounts": ACCOUNTS,
    "bank_customers": CUSTOMERS,
    "watchlist": {"cust_id": "string", "acct_nbr": "string", "data_dt": "int"},
    "answer_sheet": {"acct_nbr": "string"},
    "saved_risk": {"acct_nbr": "string", "fraud_prob": "double"},
    "holdout_scores": {
        "tx_seq": "bigint",
        "acct_nbr": "string",
        "fraud_prob": "double",
    },
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "file_kind": "string",
        "file_bytes": "binary",
    },
    "llm_responses": {
        "response_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Select ``columns``, or raise ``MissingColumnsError`` listing every column missing from ``source``."""
    columns = list(dict.fromkeys(columns))
    if missing := set(columns) - set(df.columns):
        raise MissingColumnsError(source, missing)
    return df.selectExpr(*map(quoted, columns))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
