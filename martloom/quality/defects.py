"""Seeded defect injection into real data, to test the robustness of cleaning rules and reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    lower,
    struct,
    translate,
    upper,
    when,
)

from martloom.feeds import SOURCE_ORDER_COLUMN
from martloom.operators.sampling import uniform_hash


@dataclass(frozen=True)
class Defect:
    """A transformation that corrupts one string column, and the fraction of rows to apply it to."""

    column: str
    share: float
    spoil: Callable[[Column], Column]


def _set_null(_: Column) -> Column:
    return lit(None).cast("string")


def _make_negative(units: Column) -> Column:
    return when(units.contains("-"), units).otherwise(concat(lit("-"), units))


# Known defects in each feed and their typical rates.
TYPICAL_DEFECTS = {
    "sales": (
        Defect("product_code", 0.04, lambda code: translate(upper(code), "-", "_")),
        Defect("units_sold", 0.03, _make_negative),
        Defect("region", 0.05, _set_null),
        Defect("gross_revenue", 0.04, lambda amount: concat(amount, lit(" USD"))),
    ),
    "inventory": (
        Defect("product_code", 0.05, lambda code: translate(lower(code), "-", ".")),
        Defect("stock_on_hand", 0.04, _set_null),
    ),
}


@dataclass(frozen=True)
class DefectInjector:
    """Injects defects into one feed, at most one per column. Each samples rows independently."""

    feed: str
    defects: Sequence[Defect]
    seed: int

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Corrupt the sampled cells, keeping all rows and leaving other cells unchanged."""
        updates = {}
        for defect in self.defects:
            col = F.col(defect.column)
            updates[defect.column] = when(
                self._picks(defect), defect.spoil(col)
            ).otherwise(col)
        return raw_df.withColumns(updates)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per sampled cell, with its value before and after `apply`."""
        original_values = struct(*(defect.column for defect in self.defects))
        change_structs = [
            struct(
                self._picks(defect).alias("is_picked"),
                lit(defect.column).alias("column_name"),
                F.col("_before")[defect.column].alias("old_value"),
                F.col(defect.column).alias("new_value"),
            )
            for defect in self.defects
        ]
        return (
            self.apply(raw_df.withColumn("_before", original_values))
            .select(SOURCE_ORDER_COLUMN, inline(array(*change_structs)))
            .filter("is_picked")
            .drop("is_picked")
        )

    def _picks(self, defect: Defect) -> Column:
        return (
            uniform_hash(self.seed, f"{self.feed}.{defect.column}", SOURCE_ORDER_COLUMN)
            < defect.share
        )
