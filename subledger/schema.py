"""Declared schemas of the operational tables and of the incoming batches.

Parquet enforces none of the declared constraints, so each table carries a
``TableSpec`` that the readers, validators, key generators and audit stampers
share: column types, required columns, defaults, the primary key, unique
columns, foreign keys and the names of its audit columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
KEY = T.LongType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class AuditColumns:
    """Creator, creation time, last editor and last edit time of a row."""

    creator: str
    created: str
    editor: str
    edited: str

    @property
    def names(self) -> tuple[str, str, str, str]:
        return (self.creator, self.created, self.editor, self.edited)


SHORT_AUDIT = AuditColumns("ucr", "dcr", "ulc", "dlc")
LONG_AUDIT = AuditColumns("created_by", "created_at", "modified_by", "modified_at")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    key: str | None = "id"
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    audit: AuditColumns | None = None
    stamp_on_update: bool = False
    # Column each written file is sorted by, so Parquet row-group statistics
    # let date filters skip most of a large fact table.
    cluster_by: str | None = None

    @property
    def business_columns(self) -> list[str]:
        """Columns other than the audit stamps."""
        audit = set(self.audit.names) if self.audit else set()
        return [c for c, _ in self.columns if c not in audit]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    def struct(self, columns: list[str] | None = None) -> T.StructType:
        wanted = columns or self.column_names
        types = dict(self.columns)
        return T.StructType([T.StructField(c, types[c], True) for c in wanted])


def _audit_cols(audit: AuditColumns) -> tuple[tuple[str, T.DataType], ...]:
    return (
        (audit.creator, T.StringType()),
        (audit.created, T.TimestampType()),
        (audit.editor, T.StringType()),
        (audit.edited, T.TimestampType()),
    )


S, D, B, TS = T.StringType(), T.DateType(), T.BooleanType(), T.TimestampType()

SUBSCRIBERS = TableSpec(
    "subscribers",
    (("id", KEY), ("name", S), ("address", S), ("phone", S), ("balance", MONEY),
     ("last_payment_date", D), ("suspended", B), ("date_of_birth", D)),
    required=("id", "name", "address", "phone", "balance", "suspended"),
    defaults={"balance": Decimal("0.00"), "suspended": False},
    unique=("phone",),
)

SERVICES = TableSpec(
    "services",
    (("id", KEY), ("name", S), ("description", S), ("monthly_price", MONEY)) + _audit_cols(LONG_AUDIT),
    required=("id", "name", "monthly_price"),
    defaults={"monthly_price": Decimal("0.00")},
    audit=LONG_AUDIT,
    stamp_on_update=False,
)

PACKAGES = TableSpec(
    "packages",
    (("id", KEY), ("name", S), ("description", S), ("monthly_price", MONEY), ("parent_id", KEY))
    + _audit_cols(SHORT_AUDIT),
    required=("id", "name", "monthly_price"),
    defaults={"monthly_price": Decimal("0.00")},
    audit=SHORT_AUDIT,
    stamp_on_update=True,
)

MOVIES = TableSpec(
    "movies",
    (("id", KEY), ("title", S), ("genre", S), ("release_date", D), ("price", MONEY)) + _audit_cols(SHORT_AUDIT),
    required=("id", "title", "price"),
    defaults={"price": Decimal("0.00")},
    audit=SHORT_AUDIT,
    stamp_on_update=True,
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    (("id", KEY), ("subscriber_id", KEY), ("service_id", KEY), ("package_id", KEY), ("start_date", D),
     ("end_date", D), ("subscription_id", KEY)) + _audit_cols(SHORT_AUDIT),
    required=("id", "subscriber_id", "service_id", "start_date", "end_date"),
    foreign_keys=(ForeignKey("subscriber_id", "subscribers"), ForeignKey("service_id", "services"),
                  ForeignKey("package_id", "packages")),
    audit=SHORT_AUDIT,
    stamp_on_update=True,
    cluster_by="start_date",
)

MOVIE_ORDERS = TableSpec(
    "movie_orders",
    (("id", KEY), ("subscriber_id", KEY), ("movie_id", KEY), ("order_date", D), ("price", MONEY))
    + _audit_cols(SHORT_AUDIT),
    required=("id", "subscriber_id", "movie_id", "order_date", "price"),
    defaults={"price": Decimal("0.00")},
    foreign_keys=(ForeignKey("subscriber_id", "subscribers"), ForeignKey("movie_id", "movies")),
    audit=SHORT_AUDIT,
    stamp_on_update=True,
    cluster_by="order_date",
)

PAYMENTS = TableSpec(
    "payments",
    (("id", KEY), ("subscriber_id", KEY), ("amount", MONEY), ("payment_date", D)) + _audit_cols(SHORT_AUDIT),
    required=("id", "subscriber_id", "amount", "payment_date"),
    defaults={"amount": Decimal("0.00")},
    foreign_keys=(ForeignKey("subscriber_id", "subscribers"),),
    audit=SHORT_AUDIT,
    stamp_on_update=True,
    cluster_by="payment_date",
)

ACL_EVENTS = TableSpec(
    "acl_events",
    (("seq", KEY), ("action", S), ("grantee", S), ("host", S), ("object", S), ("privilege", S)),
    required=("seq", "action", "grantee", "object", "privilege"),
    key="seq",
)

ROLE_MEMBERS = TableSpec("role_members", (("role", S), ("member", S)), required=("role", "member"), key=None)

SUBSCRIBER_BATCH = TableSpec(
    "subscriber_batch", SUBSCRIBERS.columns + (("received_at", TS),), required=("received_at",), key=None,
)

SUBSCRIPTION_REQUESTS = TableSpec(
    "subscription_requests",
    (("request_id", KEY), ("subscriber_id", KEY), ("service_name", S), ("package_name", S), ("start_date", D),
     ("end_date", D), ("subscription_id", KEY), ("received_at", TS)),
    required=("request_id", "service_name", "received_at"),
    key=None,
)

ORDER_BATCH = TableSpec(
    "order_batch",
    (("id", KEY), ("subscriber_id", KEY), ("movie_id", KEY), ("order_date", D), ("price", MONEY),
     ("received_at", TS)),
    required=("movie_id", "order_date", "received_at"),
    key=None,
)

PAYMENT_BATCH = TableSpec(
    "payment_batch",
    (("id", KEY), ("subscriber_id", KEY), ("amount", MONEY), ("payment_date", D), ("received_at", TS)),
    required=("received_at",),
    key=None,
)

# New services and packages; ``is_package`` says which, and the id in use is that of the same kind.
OFFER_BATCH = TableSpec(
    "offer_batch",
    (("is_package", B), ("service_id", KEY), ("package_id", KEY), ("name", S), ("description", S),
     ("monthly_price", MONEY), ("received_at", TS)),
    required=("is_package", "received_at"),
    key=None,
)

MOVIE_BATCH = TableSpec(
    "movie_batch",
    (("id", KEY), ("title", S), ("genre", S), ("release_date", D), ("price", MONEY), ("received_at", TS)),
    required=("received_at",),
    key=None,
)

# Each subscriber's balance at the end of an earlier day.
BALANCE_SNAPSHOT = TableSpec(
    "balance_snapshot",
    (("subscriber_id", KEY), ("taken_on", D), ("balance", MONEY)),
    required=("subscriber_id", "taken_on", "balance"),
    key="subscriber_id",
)

SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (SUBSCRIBERS, SERVICES, PACKAGES, MOVIES, SUBSCRIPTIONS, MOVIE_ORDERS, PAYMENTS, ACL_EVENTS,
                 ROLE_MEMBERS, SUBSCRIBER_BATCH, SUBSCRIPTION_REQUESTS, ORDER_BATCH, PAYMENT_BATCH, OFFER_BATCH, MOVIE_BATCH,
                 BALANCE_SNAPSHOT)
}

# The seven operational tables, in declaration order.
OPERATIONAL_TABLES = ("subscribers", "services", "packages", "movies", "subscriptions", "movie_orders", "payments")


def referencing(parent: str) -> list[tuple[str, ForeignKey]]:
    """(child table, foreign key) pairs that point at ``parent``."""
    return [(spec.name, fk) for spec in SPECS.values() for fk in spec.foreign_keys if fk.parent == parent]
