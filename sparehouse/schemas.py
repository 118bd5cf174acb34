"""Schema definitions for the seven warehouse tables and the five feeds.

Every reader, check and export takes its columns, types, widths and keys from here; no schema is
ever inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum length in Unicode code points. ``is_flag`` marks a boolean stored as a string.
    """

    name: str
    type: str
    width: int | None = None
    required: bool = False
    is_flag: bool = False

    @property
    def rules(self) -> list[str]:
        """The names of the validation rules that apply to this column."""
        value_rule = "max_length" if self.type == "string" else "type"
        return ["not_null", value_rule] if self.required else [value_rule]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to ``parent``. Its column has the same name as the parent's primary key."""

    name: str
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key


@dataclass(frozen=True)
class Table:
    """A table schema with columns in file order. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def flags(self) -> list[str]:
        return [field.name for field in self.fields if field.is_flag]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def type_of(self, column: str) -> str:
        return self.fields[self.columns.index(column)].type


def _text_field(name: str, width: int) -> Field:
    return Field(name, "string", width)


def _id_field(name: str, width: int = 20) -> Field:
    return Field(name, "string", width, required=True)


def _flag_field(name: str) -> Field:
    return Field(name, "string", 5, is_flag=True)


LOCATIONS = Table(
    "location_master",
    (
        _id_field("state_code", 2),
        _text_field("state_name", 40),
        _text_field("region", 30),
        _text_field("market_tier", 20),
        Field("registered_vehicles", "bigint"),
        Field("population", "bigint"),
        Field("vehicles_per_capita", "decimal(10,4)"),
        Field("actual_revenue_ly", "decimal(14,2)"),
        Field("expected_revenue", "decimal(14,2)"),
        Field("penetration_pct", "decimal(7,4)"),
    ),
)

SUPPLIERS = Table(
    "supplier_master",
    (
        _id_field("supplier_id"),
        _text_field("supplier_name", 120),
        _text_field("country_of_origin", 50),
        Field("lead_time_days", "int"),
        Field("quality_score", "decimal(7,4)"),
        _text_field("tariff_exposure", 20),
        Field("min_order_qty", "int"),
        Field("on_time_delivery_pct", "decimal(7,4)"),
    ),
)

CUSTOMERS = Table(
    "customer_master",
    (
        _id_field("customer_id"),
        _text_field("customer_name", 120),
        _text_field("customer_type", 40),
        _text_field("primary_state", 2),
        _text_field("region", 30),
        _text_field("account_manager", 80),
        _text_field("credit_terms", 30),
        Field("customer_since", "date"),
        Field("credit_limit", "decimal(12,2)"),
        _text_field("rfm_segment", 30),
        Field("churn_probability", "decimal(7,4)"),
    ),
)

SKUS = Table(
    "sku_master",
    (
        _id_field("sku_id"),
        _text_field("category", 50),
        Field("unit_cost", "decimal(10,2)"),
        Field("list_price", "decimal(10,2)"),
        Field("gross_margin_pct", "decimal(7,4)"),
        Field("fitment_breadth", "int"),
        Field("supplier_count", "int"),
        _flag_field("is_private_label"),
        _text_field("abc_class", 1),
        _text_field("xyz_class", 1),
        Field("composite_score", "decimal(10,4)"),
        _text_field("tier_recommendation", 30),
    ),
)

SALES = Table(
    "sales_history",
    (
        _id_field("transaction_id"),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        _id_field("sku_id"),
        _id_field("customer_id"),
        _id_field("state_code", 2),
        Field("units_ordered", "int"),
        Field("units_shipped", "int"),
        Field("unit_price", "decimal(10,2)"),
        Field("discount_pct", "decimal(7,4)"),
        Field("revenue", "decimal(12,2)"),
        _text_field("order_channel", 30),
    ),
    (
        ForeignKey("fk_sales_sku", SKUS),
        ForeignKey("fk_sales_customer", CUSTOMERS),
        ForeignKey("fk_sales_state", LOCATIONS),
    ),
)

RETURNS = Table(
    "return_history",
    (
        _id_field("return_id"),
        _id_field("transaction_id"),
        _id_field("sku_id"),
        _id_field("customer_id"),
        Field("return_date", "date"),
        Field("units_returned", "int"),
        _text_field("return_reason", 30),
        Field("return_value", "decimal(12,2)"),
        _flag_field("restockable"),
        Field("handling_cost", "decimal(10,2)"),
    ),
    (
        ForeignKey("fk_returns_txn", SALES),
        ForeignKey("fk_returns_sku", SKUS),
        ForeignKey("fk_returns_customer", CUSTOMERS),
    ),
)

SNAPSHOTS = Table(
    "inventory_snapshot",
    (
        _id_field("snapshot_id"),
        Field("week_ending", "date"),
        _id_field("sku_id"),
        Field("units_on_hand", "int"),
        Field("units_on_order", "int"),
        Field("reorder_point", "int"),
        Field("reorder_qty", "int"),
        Field("days_on_hand", "decimal(10,2)"),
        Field("inventory_value", "decimal(12,2)"),
        _flag_field("stockout_flag"),
    ),
    (ForeignKey("fk_inv_sku", SKUS),),
)

# Extra column that flags soft-deleted rows in a versioned table updated from a feed.
DELETED_COLUMN = "is_deleted"

# Parent tables load before their children; tables in the same tier are independent.
LOAD_TIERS = ((LOCATIONS, SUPPLIERS, CUSTOMERS, SKUS), (SALES,), (RETURNS, SNAPSHOTS))
WAREHOUSE_TABLES = tuple(table for tier in LOAD_TIERS for table in tier)

# Tables related by foreign keys and read by the standard reports.
LINKED_TABLES = tuple(table for table in WAREHOUSE_TABLES if table is not SUPPLIERS)

CSV_LINES = Table(
    "csv_drop",
    (
        Field("record_id", "bigint", required=True),
        Field("table_name", "string", required=True),
        Field("file_name", "string", required=True),
        Field("line_no", "int", required=True),
        Field("line_text", "string"),
    ),
)

ORDER_EVENTS = Table(
    "order_feed",
    (
        Field("event_id", "bigint", required=True),
        Field("event_time", "timestamp", required=True),
        Field("received_at", "timestamp", required=True),
        Field("event_type", "string", required=True),
        Field("transaction_id", "string", required=True),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        Field("sku_id", "string"),
        Field("customer_id", "string"),
        Field("state_code", "string"),
        Field("units_ordered", "int"),
        Field("units_shipped", "int"),
        Field("discount_pct", "decimal(7,4)"),
        Field("order_channel", "string"),
        Field("remark", "string"),
    ),
)

RETURN_REQUESTS = Table(
    "return_requests",
    (
        Field("return_id", "string", required=True),
        Field("transaction_id", "string"),
        Field("requested_units", "int"),
        Field("return_reason", "string"),
        Field("lag_days", "int"),
        Field("unit_handling_cost", "decimal(10,2)"),
        Field("passed_inspection", "boolean"),
        Field("remark", "string"),
    ),
)

STOCK_COUNTS = Table(
    "stock_counts",
    (
        Field("count_id", "bigint", required=True),
        Field("sku_id", "string", required=True),
        Field("week_ending", "date"),
        Field("units_on_hand", "int"),
        Field("counted_at", "timestamp", required=True),
    ),
)

OFFERS = Table(
    "sku_sourcing",
    (
        Field("sku_id", "string", required=True),
        Field("supplier_id", "string"),
        Field("lead_time_days", "int"),
    ),
)
