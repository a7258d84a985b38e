"""Schemas for the five stored tables and the seven feeds that modify them.

Parquet does not enforce keys, defaults or allowed values, so each constraint is declared once here.
Reads use the declared types, while writes and data quality checks use the declared constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Allowed values for the categorical columns.
CHANNELS = ("Email", "Telegram", "Slack", "Phone", "Meeting")
LEAD_SCORES = ("Hot", "Warm", "Cold")
STAGES = ("New", "Contacted", "Qualified", "Won", "Lost")
CUSTOMER_STATUSES = ("Active", "Paused", "Churned")
ORDER_STATUSES = ("Pending", "Paid", "Refunded")

OPEN_STAGES = ("New", "Contacted", "Qualified")
PROMISING_SCORES = ("Hot", "Warm")

ID = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    If a new row omits the column, it defaults to the write time when ``clocked`` is set and to
    ``default`` otherwise. For a foreign key, ``parent`` is the referenced table.
    """

    name: str
    data_type: DataType
    required: bool = False
    unique: bool = False
    allowed: tuple[str, ...] = ()
    non_negative: bool = False
    parent: Table | None = None
    default: str | None = None
    clocked: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field.name} {field.data_type.simpleString()}" for field in self.fields
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


_ROW_ID = Field("id", ID, required=True)
_CREATED_AT = Field("created_at", TIMESTAMP, clocked=True)
UPDATED_AT = Field("updated_at", TIMESTAMP, clocked=True)

CONTACTS = Table(
    "contacts",
    (
        _ROW_ID,
        Field("name", TEXT, required=True),
        Field("email", TEXT, required=True, unique=True),
        Field("company", TEXT),
        Field("phone", TEXT),
        _CREATED_AT,
        UPDATED_AT,
    ),
)

INTERACTIONS = Table(
    "interactions",
    (
        _ROW_ID,
        Field("contact_id", ID, required=True, parent=CONTACTS),
        Field("channel", TEXT, allowed=CHANNELS),
        Field("notes", TEXT),
        Field("received_at", TIMESTAMP, clocked=True),
    ),
)

LEADS = Table(
    "leads",
    (
        _ROW_ID,
        Field("contact_id", ID, required=True, parent=CONTACTS),
        Field("lead_score", TEXT, required=True, allowed=LEAD_SCORES),
        Field("stage", TEXT, required=True, allowed=STAGES, default="New"),
        Field("source", TEXT),
        _CREATED_AT,
        UPDATED_AT,
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        _ROW_ID,
        Field("contact_id", ID, required=True, unique=True, parent=CONTACTS),
        Field("since", DATE, clocked=True),
        Field(
            "status", TEXT, required=True, allowed=CUSTOMER_STATUSES, default="Active"
        ),
        _CREATED_AT,
    ),
)

ORDERS = Table(
    "customer_orders",
    (
        _ROW_ID,
        Field("customer_id", ID, required=True, parent=CUSTOMERS),
        Field("description", TEXT),
        Field("amount", MONEY, required=True, non_negative=True),
        Field("status", TEXT, required=True, allowed=ORDER_STATUSES, default="Pending"),
        _CREATED_AT,
        UPDATED_AT,
    ),
)

# A feed contains pending changes. Its first column is a sequence number assigned on receipt, and
# a row may be delivered more than once. In a feed, a required field is one that the producer
# must populate.

CONTACT_IMPORTS = Table(
    "contact_imports",
    (
        Field("line_id", ID),
        Field("batch_id", ID),
        Field("name", TEXT, required=True),
        Field("email", TEXT, required=True),
        Field("company", TEXT),
        Field("phone", TEXT),
        Field("sent_at", TIMESTAMP),
    ),
)

LEAD_IMPORTS = Table(
    "lead_imports",
    (
        Field("line_id", ID),
        Field("batch_id", ID),
        Field("email", TEXT, required=True),
        Field("lead_score", TEXT, required=True, allowed=LEAD_SCORES),
        Field("stage", TEXT, allowed=STAGES),
        Field("source", TEXT),
        Field("sent_at", TIMESTAMP),
    ),
)

ORDER_IMPORTS = Table(
    "order_imports",
    (
        Field("line_id", ID),
        Field("batch_id", ID),
        Field("email", TEXT, required=True),
        Field("description", TEXT),
        Field("amount", TEXT, required=True),
        Field("status", TEXT, allowed=ORDER_STATUSES),
        Field("sent_at", TIMESTAMP),
    ),
)

STAGE_MOVES = Table(
    "stage_moves",
    (
        Field("move_id", ID),
        Field("contact_id", ID, required=True, parent=CONTACTS),
        Field("stage", TEXT, required=True, allowed=STAGES),
        Field("moved_at", TIMESTAMP),
    ),
)

ORDER_UPDATES = Table(
    "order_updates",
    (
        Field("update_id", ID),
        Field("order_id", ID, required=True, parent=ORDERS),
        Field("status", TEXT, required=True, allowed=ORDER_STATUSES),
        Field("changed_at", TIMESTAMP),
    ),
)

INTERACTION_FEED = Table(
    "interaction_feed",
    (
        Field("message_id", ID),
        Field("contact_id", ID, required=True, parent=CONTACTS),
        Field("payload", TEXT, required=True),
        Field("arrived_at", TIMESTAMP),
    ),
)

ERASURE_REQUESTS = Table(
    "erasure_requests",
    (Field("request_id", ID), Field("email", TEXT), Field("requested_at", TIMESTAMP)),
)

STORED_TABLES = (CONTACTS, INTERACTIONS, LEADS, CUSTOMERS, ORDERS)
# Feeds processed in a regular run. Erasure runs as a separate job.
FEEDS = (
    CONTACT_IMPORTS,
    LEAD_IMPORTS,
    ORDER_IMPORTS,
    STAGE_MOVES,
    ORDER_UPDATES,
    INTERACTION_FEED,
)
ALL_TABLES = (*STORED_TABLES, *FEEDS, ERASURE_REQUESTS)


def children_of(parent: Table) -> list[tuple[Table, Field]]:
    """Return ``(table, field)`` for each table or feed foreign key that references ``parent``."""
    return [
        (table, field)
        for table in ALL_TABLES
        for field in table.fields
        if field.parent is parent
    ]
