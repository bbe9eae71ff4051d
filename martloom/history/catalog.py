"""Catalog revisions: the current snapshot, SCD Type 2 history and point-in-time costs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, struct

from martloom.feeds import CATALOG
from martloom.functions.numbers import round_scaled
from martloom.model.catalog import parse_catalog
from martloom.operators.as_of import as_of_join
from martloom.operators.first_rows import keep_first
from martloom.operators.ordered import (
    max_preceding,
    lead_increasing,
    sum_preceding,
    with_range_blocks,
    with_window_aggregates,
)
from martloom.storage.folders import Folder
from martloom.storage.scratch import materialize
from martloom.storage.tables import UpsertTable

_KEY_COLUMNS = ["product_code"]
_ATTRIBUTE_COLUMNS = CATALOG.columns[1:]


class StoredCatalog:
    """The current catalog, maintained by upserting batches of revised and new records.

    The latest revision replaces the whole record, so merges are idempotent and independent of
    batch boundaries.
    """

    def __init__(self, folder: Folder):
        latest_first = [desc_nulls_last("received_at"), desc_nulls_last("revision_id")]
        self._products = UpsertTable(folder / "products", _KEY_COLUMNS, latest_first)
        self.set_aside = UpsertTable(
            folder / "revisions_without_code", ["revision_id"], latest_first
        )

    def start_from(self, catalog: DataFrame) -> None:
        """Initialize the table from the cleaned catalog, unless it already exists."""
        if not self._products.exists():
            self._products.upsert(_normalize_revisions(catalog))

    def merge(self, raw_revisions: DataFrame) -> None:
        """Upsert one batch of revisions, and quarantine records without a product code."""
        self._products.upsert(_normalize_revisions(parse_catalog(raw_revisions)))
        self.set_aside.upsert(raw_revisions.filter(col("product_code").isNull()))

    def read(self) -> DataFrame:
        """Return one row per product with its latest `revision_id` (null if never revised)."""
        return self._products.read().drop("received_at")


def _normalize_revisions(records: DataFrame) -> DataFrame:
    """Drop records without a product code and cast revision metadata, defaulting it to null."""
    metadata_types = {"received_at": "timestamp_ntz", "revision_id": "long"}
    return records.filter(col("product_code").isNotNull()).select(
        *CATALOG.columns,
        *(
            (col(name) if name in records.columns else lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in metadata_types.items()
        ),
    )


def catalog_versions(catalog: DataFrame, raw_revisions: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 history as numbered versions with validity intervals.

    The initial catalog record has a null (unbounded) `valid_from`. A no-op revision does not
    create a version. Histories are processed in range blocks to avoid skew, so a product with a
    large share of all revisions does not end up in one task.
    """
    revisions = keep_first(
        _normalize_revisions(parse_catalog(raw_revisions)),
        [*_KEY_COLUMNS, "received_at"],
        [desc("revision_id")],
    )
    states = (
        _normalize_revisions(catalog)
        .unionByName(revisions)
        .select(
            *_KEY_COLUMNS,
            col("received_at").alias("valid_from"),
            struct(*_ATTRIBUTE_COLUMNS).alias("state"),
        )
    )
    valid_from = col("valid_from")
    state = col("state")
    states = with_range_blocks(states, _KEY_COLUMNS, [valid_from], "block")
    block = col("block")
    changes = (
        with_window_aggregates(
            states,
            _KEY_COLUMNS,
            [valid_from],
            {"last": max_preceding(struct(valid_from, state))},
            block,
        )
        .filter(~state.eqNullSafe(col("last.state")))
        .drop("last")
    )
    aggregates = {
        "earlier": sum_preceding(lit(1)),
        "valid_to": lead_increasing(valid_from),
    }
    return with_window_aggregates(
        changes, _KEY_COLUMNS, [valid_from], aggregates, block
    ).select(
        *_KEY_COLUMNS,
        (col("earlier") + 1).alias("version_no"),
        "valid_from",
        "valid_to",
        "state.*",
    )


def compute_margin_at_historic_cost(
    sales: DataFrame, versions: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Compute each sale's margin at the cost as of its date. For `census`, see `lookup_join`."""
    costs = versions.select(
        *_KEY_COLUMNS, "valid_from", "valid_to", "version_no", "unit_cost"
    )
    sales_with_cost = as_of_join(
        sales.select(
            "transaction_id", "product_code", "sale_date", "units_sold", "net_revenue"
        ),
        materialize(costs),
        "product_code",
        "sale_date",
        spread_by=["transaction_id"],
        census=census,
    )
    margin = round_scaled(col("net_revenue") - col("unit_cost") * col("units_sold"))
    return sales_with_cost.withColumn("margin_usd", margin).drop(
        "units_sold", "net_revenue"
    )
