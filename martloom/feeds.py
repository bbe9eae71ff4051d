"""Schemas of the catalog, sales and inventory feeds. All source columns arrive as strings."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# A row's position in its source. Spark does not preserve row order, so keep-first deduplication
# needs an explicit column. Any sortable type works, as long as values are unique within a table.
SOURCE_ORDER_COLUMN = "src_order"

# A map of column name to string value for sender-supplied columns outside the feed's schema.
EXTRAS_COLUMN = "sender_extras"


class InputError(ValueError):
    """The input data is invalid. Unlike a cluster failure, this error is not retryable."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with an `InputError` that lists all `columns` missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InputError(f"{table_name} lacks required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class FeedSpec:
    """A feed's schema: its columns in source order, and their roles."""

    name: str
    columns: tuple[str, ...]
    date_column: str
    quantities: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.optional)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"`{name}` string" for name in self.columns)

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Validate required columns and select the feed's columns as strings, then any extras."""
        require_columns(raw_df, self.required, self.name)
        dtypes = dict(raw_df.dtypes)
        feed_columns = [
            (
                name
                if dtypes.get(name) == "string"
                else (col(name) if name in dtypes else lit(None))
                .cast("string")
                .alias(name)
            )
            for name in self.columns
        ]
        return raw_df.select(
            *feed_columns,
            *(quoted(name) for name in dtypes if name not in self.columns),
        )


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that Spark resolves it even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


CATALOG = FeedSpec(
    name="catalog",
    columns=(
        "product_code",
        "product_name",
        "category",
        "subcategory",
        "unit_cost",
        "supplier",
        "launch_date",
        "is_active",
    ),
    date_column="launch_date",
)

SALES = FeedSpec(
    name="sales",
    columns=(
        "transaction_id",
        "product_code",
        "sale_date",
        "region",
        "sales_rep",
        "units_sold",
        "unit_price",
        "discount_pct",
        "gross_revenue",
        "net_revenue",
        "currency",
    ),
    date_column="sale_date",
    quantities=(
        "units_sold",
        "unit_price",
        "discount_pct",
        "gross_revenue",
        "net_revenue",
    ),
    optional=("sales_rep", "currency"),
)

INVENTORY = FeedSpec(
    name="inventory",
    columns=(
        "product_code",
        "warehouse",
        "stock_on_hand",
        "reserved_stock",
        "reorder_point",
        "reorder_qty",
        "last_counted_date",
        "unit_weight_kg",
        "storage_zone",
        "below_reorder",
        "stock_value_usd",
    ),
    date_column="last_counted_date",
    quantities=(
        "stock_on_hand",
        "reserved_stock",
        "reorder_point",
        "reorder_qty",
        "unit_weight_kg",
        "stock_value_usd",
    ),
    optional=("storage_zone", "below_reorder"),
)

FEEDS = {feed.name: feed for feed in (CATALOG, SALES, INVENTORY)}
