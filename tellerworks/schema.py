"""Table schema definitions: types, defaults, constraints and foreign keys."""

from dataclasses import dataclass

# Sentinel for date and timestamp columns that default to the load time.
LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `required` columns are non-nullable, and input files may omit `may_be_absent` columns. `default` is
    given as a string. `max_length` is only enforced during migration.
    """

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    allowed: tuple[str, ...] = ()
    default: str | None = None
    max_length: int | None = None
    parent: "Table | None" = None
    may_be_absent: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key. Only `redelivered` feeds may contain duplicates."""

    name: str
    fields: tuple[Field, ...]
    redelivered: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def references(self) -> list[Field]:
        """The foreign key fields. Each has the same name as the primary key it references."""
        return [field for field in self.fields if field.parent]

    @property
    def unique_columns(self) -> list[str]:
        """The columns with a unique constraint, excluding the primary key."""
        return [field.name for field in self.fields if field.unique]


def _define_table(
    name: str, primary_key: str, *fields: Field, redelivered: bool = False
) -> Table:
    return Table(
        name, (Field(primary_key, "bigint", required=True), *fields), redelivered
    )


def _foreign_key(parent: Table, required: bool = False) -> Field:
    return Field(parent.key, "bigint", required=required, parent=parent)


ACCOUNT_TYPES = ("CHECKING", "SAVINGS", "CREDIT", "LOAN")
CATEGORY_TYPES = ("INCOME", "EXPENSE", "TRANSFER")
CHANNELS = ("ATM", "ONLINE", "POS", "TRANSFER", "DIRECT_DEPOSIT")
TRANSACTION_STATUSES = ("COMPLETED", "PENDING", "FAILED", "REVERSED")
PAYMENT_STATUSES = ("PENDING", "PAID", "OVERDUE", "PARTIAL")
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
HOME_COUNTRY = "US"
STOCK, CRYPTO = ASSET_CLASSES = ("STOCK", "CRYPTO")

CUSTOMERS = _define_table(
    "customers",
    "customer_id",
    Field("full_name", required=True, max_length=100),
    Field("email", required=True, unique=True, max_length=150),
    Field("phone", max_length=20, may_be_absent=True),
    Field("date_of_birth", "date", may_be_absent=True),
    Field("joined_date", "date", default=LOAD_TIME),
    Field("credit_limit", "decimal(12,2)", default="5000.00"),
    Field("is_active", "boolean", default="true"),
)

ACCOUNTS = _define_table(
    "accounts",
    "account_id",
    _foreign_key(CUSTOMERS, required=True),
    Field("account_type", required=True, allowed=ACCOUNT_TYPES),
    Field("account_number", required=True, unique=True, max_length=30),
    Field("balance", "decimal(15,2)", default="0.00"),
    Field("currency", default="USD", max_length=3, may_be_absent=True),
    Field("opened_date", "date", default=LOAD_TIME),
    Field("is_active", "boolean", default="true"),
)

CATEGORIES = _define_table(
    "categories",
    "category_id",
    Field("category_name", required=True, unique=True, max_length=50),
    Field("category_type", required=True, allowed=CATEGORY_TYPES),
)

TRANSACTIONS = _define_table(
    "ledger_transactions",
    "transaction_id",
    _foreign_key(ACCOUNTS, required=True),
    _foreign_key(CATEGORIES),
    Field("txn_date", "timestamp_ntz", default=LOAD_TIME),
    Field("amount", "decimal(12,2)", required=True),
    Field("txn_type", required=True, allowed=("DEBIT", "CREDIT")),
    Field("description"),
    Field("reference_id", max_length=50),
    Field("merchant_name", max_length=100),
    Field("merchant_city", max_length=100),
    Field("merchant_country", default=HOME_COUNTRY, max_length=2),
    Field("channel", allowed=CHANNELS),
    Field("status", allowed=TRANSACTION_STATUSES, default="COMPLETED"),
    Field("market_notes", may_be_absent=True),
)

LOAN_PAYMENTS = _define_table(
    "loan_payments",
    "payment_id",
    _foreign_key(ACCOUNTS, required=True),
    Field("due_date", "date", required=True),
    Field("amount_due", "decimal(10,2)", required=True),
    Field("principal", "decimal(10,2)", required=True),
    Field("interest", "decimal(10,2)", required=True),
    Field("amount_paid", "decimal(10,2)", default="0.00"),
    Field("paid_date", "date"),
    Field("status", allowed=PAYMENT_STATUSES, default="PENDING"),
    Field("days_late", "int", default="0"),
)

# In dependency order: parent tables come before the tables that reference them.
LEDGER_TABLES = (CUSTOMERS, ACCOUNTS, CATEGORIES, TRANSACTIONS, LOAN_PAYMENTS)

INBOX = _define_table(
    "ledger_inbox",
    "record_id",
    Field("received_at", "timestamp_ntz", required=True),
    Field("target_table", required=True),
    _foreign_key(CUSTOMERS),
    _foreign_key(ACCOUNTS),
    _foreign_key(CATEGORIES),
    Field("payload"),
    redelivered=True,
)

LEGACY_ROWS = _define_table(
    "legacy_rows", "line_id", Field("source_table", required=True), Field("payload")
)

MARKET_RESPONSES = _define_table(
    "market_responses",
    "response_id",
    Field("feed", required=True),
    Field("symbol", required=True),
    Field("fetched_at", "timestamp_ntz", required=True),
    Field("payload"),
    redelivered=True,
)

INSTRUMENTS = Table(
    "instruments",
    (
        Field("symbol", required=True),
        Field("asset_class", required=True, allowed=ASSET_CLASSES),
        Field("merchant_name", required=True),
        Field("list_order", "int", required=True),
    ),
)

TRADES = _define_table(
    "trades",
    "trade_id",
    _foreign_key(ACCOUNTS),
    Field("symbol"),
    Field("side"),
    Field("quantity", "decimal(18,6)"),
    Field("trade_time", "timestamp_ntz"),
    Field("fill_price", "decimal(18,6)"),
    redelivered=True,
)

FRAUD_REVIEWS = _define_table(
    "fraud_reviews",
    "review_id",
    _foreign_key(TRANSACTIONS),
    Field("reviewed_at", "timestamp_ntz"),
    Field("is_confirmed_fraud", "boolean"),
)

RUN_LOG = _define_table(
    "api_run_log",
    "log_id",
    Field("run_time", "timestamp_ntz"),
    Field("data_source"),
    Field("records_added", "bigint"),
    Field("records_enriched", "bigint"),
    Field("notes"),
)

MERCHANT_CHARGES = _define_table(
    "merchant_charges",
    "charge_id",
    _foreign_key(ACCOUNTS),
    Field("merchant_name"),
    Field("charged_at", "timestamp_ntz"),
    Field("amount", "decimal(12,2)"),
    Field("status", allowed=TRANSACTION_STATUSES),
    redelivered=True,
)

# Output table: written by the fraud rules, and analysts may also add flags manually.
FRAUD_FLAGS = _define_table(
    "fraud_flags",
    "flag_id",
    _foreign_key(TRANSACTIONS),
    _foreign_key(ACCOUNTS),
    _foreign_key(CUSTOMERS),
    Field("flag_type", required=True),
    Field("flag_month"),
    Field("severity", required=True, allowed=SEVERITIES),
    Field("description"),
    Field("flagged_at", "timestamp_ntz", default=LOAD_TIME),
    Field("is_reviewed", "boolean", default="false"),
    Field("is_confirmed_fraud", "boolean", default="false"),
    Field("run_number", "int"),
)

MARKET_TABLES = (MARKET_RESPONSES, INSTRUMENTS, TRADES)
INPUT_TABLES = (
    *LEDGER_TABLES,
    INBOX,
    LEGACY_ROWS,
    *MARKET_TABLES,
    FRAUD_REVIEWS,
    RUN_LOG,
    MERCHANT_CHARGES,
)
