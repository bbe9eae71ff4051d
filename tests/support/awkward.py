"""Small synthetic test tables with nulls, ties, hot keys and corrupted text."""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.support.tables import write_tables

CODES = [
    None,
    "",
    "???",
    " art_1 ",
    "art..2",
    "\tART-3\xa0",
    "ART/4",
    "ART - 5",
    "straße",
    "A\n",
]
NUMBERS = [
    None,
    "",
    "0",
    "-0",
    "-3",
    "1.",
    ".5",
    "$1,200.50",
    "(8.5)",
    "1e3",
    "２",
    "2.0.1",
    "7\n",
]
DATES = [
    None,
    "2024-02-30",
    "05/03/2024",
    "5/3/2024",
    "2025-03-01T23:59:59",
    "2025-01-01 24:00:00",
]
LABELS = [
    None,
    "",
    "  ",
    "north",
    " North\xa0",
    "Süd",
    "😀",
    "Ａ",
    'a,"b"\n\\',
    "=1+1",
    "NA",
]
COSTS = [None, "0", "$5", " 4.5 ", "1.2e+01", "14d", "NaN", "-2"]
FLAGS = ["True", "True", "False", "YES", "y", " true", "1", "1.0", None]


class _RandomRowGenerator(Random):
    def mostly(self, typical_value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.2 else typical_value

    def code(self):
        """Return a random product code, skewed so about a third of rows share one hot key."""
        return self.mostly(
            "ART-0" if self.random() < 0.4 else f"ART-{self.randrange(40)}", CODES
        )

    def label(self, *typical_values):
        return self.mostly(self.choice(typical_values), LABELS)

    def number(self, *typical_values):
        return self.mostly(str(self.choice(typical_values)), NUMBERS)

    def day(self, lookback_days):
        return self.mostly(
            str(date(2025, 7, 10) - timedelta(self.randrange(lookback_days))), DATES
        )

    def moment(self):
        return datetime(2024, 1, 1) + timedelta(
            self.randrange(0, 540, 9), self.choice([0, 60, 90])
        )

    def product(self):
        return {
            "product_code": self.code(),
            "product_name": self.label(
                "Pot", "pot ", "Pots", "Post", "Rake", "Bake", "Tent  Peg"
            ),
            "category": self.label("Garden", "Kitchen", "Marine"),
            "subcategory": self.label("Pots", "Tools"),
            "unit_cost": self.mostly(self.choice(["2.5", "4", "10.01"]), COSTS),
            "supplier": self.label("Orvandel Works", "Tessarune Trading", "Other"),
            "launch_date": self.day(900),
            "is_active": self.choice(FLAGS),
        }

    def sale(self):
        return {
            "transaction_id": self.mostly(
                f"T{self.randrange(900)}", [None, "PENDING", "t1", ""]
            ),
            "product_code": self.code(),
            "sale_date": self.day(500),
            "region": self.label("North", "South", "Unknown"),
            "sales_rep": self.label("Ada", "Bo", "Cy"),
            "units_sold": self.number(1, 2, 5, 0.5),
            "unit_price": self.number(1.15, 10, 10.5, 99.99),
            "discount_pct": self.number(0, 0.1, 0.2, 0.3, 0.35, 1),
            "gross_revenue": self.mostly(self.number(10, 21, 50), [None]),
            "net_revenue": self.mostly(self.number(9, 10, 40.25), [None]),
            "currency": self.label("USD", "USD", "EUR", " eur", "GBP"),
        }

    def stock_line(self):
        return {
            "product_code": self.code(),
            "warehouse": self.label("W1", "W2", "W3", "W4", "W5"),
            "stock_on_hand": self.number(0, 5, 20, 30.5, 100),
            "reserved_stock": self.number(0, 0, 10),
            "reorder_point": self.number(10, 20, 50),
            "reorder_qty": self.number(40),
            "last_counted_date": self.day(150),
            "unit_weight_kg": self.number(0.25, "3 kg"),
            "storage_zone": self.label("Rack"),
            "below_reorder": self.choice(FLAGS),
            "stock_value_usd": self.number(0, 12.34, 500),
        }

    def quote(self):
        return {
            "rate_date": date(2025, 7, 10) - timedelta(self.randrange(400)),
            "currency": self.label("EUR", "eur ", "USD"),
            "usd_per_unit": self.mostly(
                self.uniform(1, 2), [None, 0.0, -1.0, inf, nan]
            ),
        }

    def run(self):
        table_names = (
            "catalog",
            "sales",
            "inventory",
            "unified_product",
            "transaction",
        )
        return {
            "run_timestamp": datetime(2025, 1, 1)
            + timedelta(hours=12 * self.randrange(300)),
            "status": self.mostly("success", ["error", "Success"]),
            **{
                f"{name}_rows": self.mostly(100, [0, 80, 120, 121])
                for name in table_names
            },
        }

    def empty_file(self):
        run_date = date(2025, 7, self.choice([1, 2, 4, 5, 9]))
        return {
            "run_date": run_date,
            "file_name": self.choice("abcdefg"),
            "content": b"",
        }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    generator = _RandomRowGenerator(seed)

    def generate_rows(id_column, n_rows, row_factory, *, n_duplicates=0):
        ids = generator.sample(range(-n_rows, 3 * n_rows), n_rows)
        rows = [
            {id_column: row_id, "received_at": generator.moment(), **row_factory()}
            for row_id in ids
        ]
        return rows + generator.choices(rows, k=n_duplicates)

    return write_tables(
        data_dir,
        catalog_extract=generate_rows("src_order", 90, generator.product),
        sales_extract=generate_rows("src_order", 1200, generator.sale),
        inventory_extract=generate_rows("src_order", 300, generator.stock_line),
        catalog_revisions=generate_rows("revision_id", 300, generator.product),
        inventory_counts=generate_rows(
            "count_id", 900, generator.stock_line, n_duplicates=60
        ),
        product_lookups=generate_rows(
            "lookup_id", 80, lambda: {"asked_code": generator.code()}, n_duplicates=20
        ),
        sales_workbooks=generate_rows("file_id", 25, generator.empty_file),
        inventory_files=generate_rows("file_id", 12, generator.empty_file),
        exchange_rates=generate_rows("rate_id", 600, generator.quote),
        run_history=generate_rows("run_id", 60, generator.run, n_duplicates=5),
    )
