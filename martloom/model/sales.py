"""Cleaning transformations for raw sales records."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64, year

from martloom.feeds import SALES, SOURCE_ORDER_COLUMN, require_columns
from martloom.functions.dates import month_label, parse_timestamp, quarter_label
from martloom.functions.numbers import lenient_number, round_scaled
from martloom.functions.text import canonical_code, label_or_default
from martloom.operators.first_rows import keep_first
from martloom.operators.key_filter import KeyFilter
from martloom.operators.sizing import fits_broadcast

UNKNOWN_REGION = "Unknown"
CALENDAR_LABELS = ("sale_year_month", "sale_year", "sale_quarter")
CLEAN_SALES_COLUMNS = (*SALES.columns, *CALENDAR_LABELS)


def clean_sales(
    raw_df: DataFrame,
    extra_keys: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    *,
    stored: bool = False,
) -> DataFrame:
    """Return one typed, cleaned row per transaction ID. Extra columns pass through.

    Returns are dropped before deduplication, so a return never displaces a later sale with the
    same ID. Parsing runs last to avoid work on discarded rows.

    Set `stored` if the input is cheap to re-read. For large stored inputs, IDs are counted first
    so that only potential duplicates are shuffled.
    """
    require_columns(raw_df, [*SALES.required, SOURCE_ORDER_COLUMN], SALES.name)
    sales_df = drop_returns(raw_df)
    if not stored or fits_broadcast(raw_df):
        return parse_sales(deduplicate_transactions(sales_df, extra_keys), date_formats)
    key_hash = xxhash64("transaction_id", *extra_keys)
    duplicate_filter = KeyFilter.of_repeats(raw_df, key_hash)
    deduped_df = deduplicate_transactions(
        duplicate_filter.possible(sales_df, key_hash), extra_keys
    )
    return parse_sales(
        duplicate_filter.ruled_out(sales_df, key_hash).union(deduped_df), date_formats
    )


@cache
def is_return() -> Column:
    """Flag raw rows with negative units. Missing or unparseable units do not count as a return."""
    units = col("units_sold").cast("string")
    return coalesce(units.contains("-") & (lenient_number(units) < 0), lit(False))


def drop_returns(raw_df: DataFrame) -> DataFrame:
    """Filter returns out of the raw sales."""
    return raw_df.filter(~is_return())


def deduplicate_transactions(
    sales_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row in source order per exact transaction ID. Null IDs form one group."""
    return keep_first(
        sales_df, [*transaction_key(), *extra_keys], [SOURCE_ORDER_COLUMN]
    )


def transaction_key() -> list[Column]:
    """Return the hash of the transaction ID, followed by the ID itself.

    IDs share long prefixes, so leading with the hash lets a sort compare integers instead.
    """
    return [F.hash("transaction_id"), col("transaction_id")]


def parse_sales(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast columns, fill missing revenue and add calendar labels.

    No rows are dropped. Also supports streaming DataFrames.
    """
    return add_calendar_labels(
        fill_net_revenue(fill_gross_revenue(cast_sales_columns(raw_df, date_formats)))
    )


def cast_sales_columns(
    raw_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Normalize the product code and region, and parse the sale date and numeric columns."""
    return SALES.conform(raw_df).withColumns(_typed_columns(*date_formats))


@cache
def _typed_columns(*date_formats: str) -> dict[str, Column]:
    return {
        "product_code": canonical_code(col("product_code")),
        "sale_date": parse_timestamp(col("sale_date"), date_formats),
        "region": label_or_default(col("region"), UNKNOWN_REGION),
        **{name: lenient_number(col(name)) for name in SALES.quantities},
    }


def implied_gross() -> Column:
    """Compute units sold times unit price, rounded to the cent."""
    return round_scaled(col("units_sold") * col("unit_price"))


def implied_net(discount: Column) -> Column:
    """Apply the fractional `discount` to gross revenue and round to the cent."""
    return round_scaled(col("gross_revenue") * (1 - discount))


def fill_gross_revenue(sales_df: DataFrame) -> DataFrame:
    """Derive gross revenue where it is null. Existing values are not validated."""
    return sales_df.withColumn(
        "gross_revenue", coalesce("gross_revenue", implied_gross())
    )


def fill_net_revenue(sales_df: DataFrame) -> DataFrame:
    """Derive net revenue where it is null. A null discount is treated as 0 but is left null."""
    discount = coalesce("discount_pct", lit(0.0))
    return sales_df.withColumn(
        "net_revenue", coalesce("net_revenue", implied_net(discount))
    )


def add_calendar_labels(sales_df: DataFrame) -> DataFrame:
    """Add the month, year and quarter of the sale. All are null if `sale_date` is null."""
    sale_date = col("sale_date")
    return sales_df.withColumns(
        {
            "sale_year_month": month_label(sale_date),
            "sale_year": year(sale_date).cast("long"),
            "sale_quarter": quarter_label(sale_date),
        }
    )


def filter_dated_product_sales(sales_df: DataFrame) -> DataFrame:
    """Keep cleaned sales with a product code and date, and add the calendar date as `sale_day`."""
    has_code_and_date = col("product_code").isNotNull() & col("sale_date").isNotNull()
    return sales_df.filter(has_code_and_date).withColumn(
        "sale_day", col("sale_date").cast("date")
    )
