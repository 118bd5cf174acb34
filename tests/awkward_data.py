"""Edge-case warehouse data: ties, nulls, orphaned keys, negative and extreme amounts, and period boundary dates.

All names and malformed CSV lines are synthetic.
"""

import random
from datetime import UTC, date, datetime, timedelta

from sparehouse import schemas

MAX_INT = 2**31 - 1

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
SKU_IDS = [f"K{i:02d}" for i in range(22)] + ["k01", "K01 ", "￮", "\U0001f527"]
CUSTOMER_IDS = [f"C{i:02d}" for i in range(28)]
SUPPLIER_IDS = [f"S{i}" for i in range(9)]
STATES = ["TX", "CA", "NY", "OH", "KS", "GA", "DC", "XA", "XB", "tx"]

REGIONS = ["West", "west", "Southwest", "Plains", "Gulf", "", None]
CATEGORIES = [
    "Brakes",
    "Brakes",
    "Brakes",
    "brakes",
    "Filters",
    "Filters",
    "",
    "** OVERALL **",
    None,
]
CHANNELS = ["Web", "Web", "web", "", None]
FLAGS = ["1", "0", "true", "FALSE", "tRuE", " 1", "true\n", "yes", "", None]
REASONS = [
    "Overstock",
    "Duplicate Order",
    "Wrong Part",
    "wrong part",
    "Overstock ",
    "",
    None,
]
PRICES = ["0.00", "0.01", "0.05", "19.99", "10.00", "10.00", "-3.35", "250.50", None]
DISCOUNTS = [
    "0",
    "0",
    "10",
    "15",
    "50",
    "33.3333",
    "100",
    "100.0001",
    "-999.9999",
    None,
]
UNITS = [0, 1, 1, 2, 2, 3, 3, 10, 40, -1, None]
NAMES = [
    *(
        "Axle Works",
        "AXLE-WORKS!",
        "Axle Worksx",
        "Axle Worksxy",
        "Axle Wurksxy",
        "xle Wurksxy",
        "Axle Wroks",
    ),
    *("Hub Cap Co", "Hub Cap C", "Hub Cap Ca", "Hüb Cap Co", "Hub KCap Co"),
    *(
        ' padded, "quoted" ',
        "two\nlines\r\nand\rmore",
        "back\\slash\\",
        '""',
        "#hash",
        "NULL",
        "",
        None,
    ),
]
BOUNDARY_DAYS = [
    date.fromisoformat(day) + timedelta(days=offset)
    for day in (
        "2023-06-04",
        "2024-06-02",
        "2024-12-01",
        "2025-06-01",
        "2025-11-30",
        "2026-04-05",
        "2026-05-31",
    )
    for offset in (-2, -1, 0)
]
BAD_FIELDS = [
    *(
        "",
        '""',
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "0x1",
        "١",
        "NULL",
        "2147483648",
        "-2147483648",
        "007",
        "-0",
    ),
    *(
        "99999999.995",
        "99999999.994",
        "1.005",
        "-1.005",
        "999.99995",
        "9223372036854775808",
    ),
    *(
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2024-1-05",
        "2024-01-05 ",
        "12024-01-05",
    ),
    *(
        'a"b',
        '"a"b',
        '"open',
        '"a""b"',
        '"a,b"',
        '","',
        '""""',
        ' "a"',
        "a\\",
        '"a\\"',
        "x" * 3000,
        "a\rb",
    ),
    *("\U0001f527" * 2, "\U0001f527" * 20, "\U0001f527" * 21, '"' + '""' * 2000 + '"'),
]


class _RandomDataGenerator(random.Random):
    def day(self):
        draw = self.random()
        if draw < 0.05:
            return None
        if draw < 0.35:
            return self.choice(BOUNDARY_DAYS)
        return date(2026, 6, 20) - timedelta(
            days=self.randrange(120 if draw < 0.7 else 1200)
        )

    def week(self):
        saturday = date(2026, 6, 6) - timedelta(weeks=self.choice([*range(12), 52, 53]))
        return self.choice([saturday] * 10 + [saturday - timedelta(days=3), None])

    def instant(self):
        midnight = datetime(2026, 6, 1, tzinfo=UTC) + timedelta(days=self.randrange(12))
        return midnight + timedelta(microseconds=self.choice([-1, 0, 0, 1]))

    def units(self):
        return MAX_INT if self.random() < 0.004 else self.choice(UNITS)

    def sku(self):
        return self.choice(SKU_IDS[3:] + ["K03"] * 12 + ["K04", "K05"] * 4 + ["nobody"])

    def customer(self):
        return self.choice(CUSTOMER_IDS[3:] + ["C03"] * 14 + ["nobody"])

    def sale_id(self):
        return f"T{self.choice([7] * 10 + [*range(60), *range(9000, 9015)]):04d}"

    def table(self, table, keys, **column_specs):
        """Generate one row per key. Other columns are sampled from a list or produced by a callable."""
        return [
            {table.key: key}
            | {
                name: spec() if callable(spec) else self.choice(spec)
                for name, spec in column_specs.items()
            }
            for key in keys
        ]

    def redelivered(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    tables = _generate_masters(rng) | _generate_facts(rng)
    return (
        tables
        | _generate_feeds(rng)
        | {schemas.CSV_LINES: _generate_csv_delivery(rng, tables)}
    )


def _generate_masters(rng):
    return {
        schemas.LOCATIONS: rng.table(
            schemas.LOCATIONS,
            STATES,
            region=REGIONS,
            registered_vehicles=[0, 1000, 1000, 3000, 7, -500, None],
            population=[10, 2500, None],
        ),
        schemas.SUPPLIERS: rng.table(
            schemas.SUPPLIERS,
            SUPPLIER_IDS,
            supplier_name=NAMES,
            country_of_origin=["Here", None],
            lead_time_days=[5, None],
            tariff_exposure=[
                "7",
                "12.5%",
                "999.9999",
                "1000",
                "1.23456",
                "5.",
                "7\n",
                "n/a",
                "",
                None,
            ],
            min_order_qty=[0, 5, 100, None],
        ),
        schemas.CUSTOMERS: rng.table(
            schemas.CUSTOMERS,
            CUSTOMER_IDS,
            customer_name=NAMES + NAMES[:12],
            customer_type=["Fleet", "Shop", "", None],
            primary_state=["TX"] * 8 + ["tx", "CA", "ZZ", None],
            region=REGIONS,
            account_manager=["A", None],
            customer_since=rng.day,
            credit_limit=["0", "100", "500", "-5", None],
        ),
        schemas.SKUS: rng.table(
            schemas.SKUS,
            SKU_IDS,
            category=CATEGORIES,
            unit_cost=PRICES,
            list_price=[*PRICES, "99999999.99"],
            gross_margin_pct=["40", "0", "-8", "99.9999", "100", "125", None],
            fitment_breadth=[0, -1, 30, None],
            is_private_label=FLAGS,
            abc_class=["A", None],
        ),
    }


def _generate_facts(rng):
    return {
        schemas.SALES: rng.table(
            schemas.SALES,
            [f"T{i:04d}" for i in rng.sample(range(1500), 1500)],
            order_date=rng.day,
            ship_date=rng.day,
            sku_id=rng.sku,
            customer_id=rng.customer,
            state_code=["TX"] * 20 + STATES[:-2] + ["ZZ"],
            units_ordered=rng.units,
            units_shipped=rng.units,
            unit_price=PRICES,
            discount_pct=DISCOUNTS,
            revenue=["0", "10", "10", "20", "-10", "-20", "0.01", "400", None],
            order_channel=CHANNELS,
        ),
        schemas.RETURNS: rng.table(
            schemas.RETURNS,
            [f"R{i:03d}" for i in range(250)],
            transaction_id=rng.sale_id,
            sku_id=rng.sku,
            customer_id=rng.customer,
            return_date=rng.day,
            units_returned=rng.units,
            return_reason=REASONS,
            return_value=PRICES,
            restockable=FLAGS,
            handling_cost=PRICES,
        ),
        schemas.SNAPSHOTS: rng.table(
            schemas.SNAPSHOTS,
            [f"N{i}" for i in range(500)],
            week_ending=rng.week,
            sku_id=rng.sku,
            units_on_hand=[0, 0, 0, 1, 2, 5, 900, -1, MAX_INT, None],
            units_on_order=[0, 1, MAX_INT, None],
            reorder_point=[0, 2, 5, 5, -1, MAX_INT, None],
            reorder_qty=[0, 1, 4, 4, -2, MAX_INT, None],
            days_on_hand=PRICES,
            inventory_value=PRICES,
            stockout_flag=FLAGS,
        ),
    }


def _generate_feeds(rng):
    feeds = {
        schemas.ORDER_EVENTS: rng.table(
            schemas.ORDER_EVENTS,
            range(200),
            event_time=rng.instant,
            received_at=rng.instant,
            event_type=["add", "add", "add", "change", "cancel", "Cancel"],
            transaction_id=rng.sale_id,
            order_date=rng.day,
            ship_date=rng.day,
            sku_id=[*SKU_IDS, "nobody", None],
            customer_id=[*CUSTOMER_IDS, None],
            state_code=[*STATES, None],
            units_ordered=rng.units,
            units_shipped=rng.units,
            discount_pct=DISCOUNTS,
            order_channel=CHANNELS,
        ),
        schemas.RETURN_REQUESTS: rng.table(
            schemas.RETURN_REQUESTS,
            [f"Q{i}" for i in range(120)],
            transaction_id=lambda: rng.choice([rng.sale_id()] * 9 + [None]),
            requested_units=rng.units,
            return_reason=REASONS,
            lag_days=[0, 3, -2, 400, None],
            unit_handling_cost=PRICES,
            passed_inspection=[True, False, None],
        ),
        schemas.STOCK_COUNTS: rng.table(
            schemas.STOCK_COUNTS,
            range(400),
            sku_id=rng.sku,
            week_ending=rng.week,
            units_on_hand=rng.units,
            counted_at=rng.instant,
        ),
        schemas.OFFERS: rng.table(
            schemas.OFFERS,
            [rng.sku() for _ in range(90)],
            supplier_id=[*SUPPLIER_IDS, "nobody", None],
            lead_time_days=[-1, 0, 7, 8, 8, 21, 21, 365, None],
        ),
    }
    return {table: rng.redelivered(rows) for table, rows in feeds.items()}


def _generate_csv_delivery(rng, tables):
    """Serialize the tables as CSV lines, including malformed, duplicate, modified and new-key records."""
    files = {("other", "other.csv"): ["id", "1"]}
    for table, rows in tables.items():
        for part in range(2):
            lines = [
                _generate_csv_line(rng, table, row)
                for row in rng.sample(rows, min(len(rows), 400) * 4 // 5)
            ]
            files[table.name, f"{table.name}_{part}.csv"] = [
                ",".join(table.columns),
                *lines,
                "",
                "\r",
                "\r\r",
                None,
            ]
    numbered_lines = [
        (*file, line_no, text)
        for file, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        dict(zip(schemas.CSV_LINES.columns, (index, *line), strict=True))
        for index, line in enumerate(numbered_lines)
    ]


def _generate_csv_line(rng, table, row):
    values = [
        "" if row.get(name) is None else str(row[name]).replace("\n", " ")
        for name in table.columns
    ]
    quoted = ['"' + value.replace('"', '""') + '"' for value in values]
    fields = [
        escaped if set(raw) & set('",') or rng.random() < 0.1 else raw
        for raw, escaped in zip(values, quoted)
    ]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    return ",".join(fields) + rng.choice([""] * 20 + ["\r"] * 5 + [",", "\r\r"])
