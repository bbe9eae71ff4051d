"""The append-only log of published runs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from martloom.operators.literals import literal_table
from martloom.storage.folders import Folder
from martloom.storage.tables import AppendTable

SUCCESS = "success"
ERROR = "error"

# Maps each dataset to its row count column in the log.
COUNT_COLUMNS = {
    "catalog": "catalog_rows",
    "sales_clean": "sales_rows",
    "inventory_clean": "inventory_rows",
    "unified_products": "unified_product_rows",
    "unified_transactions": "transaction_rows",
}
COUNTS_SCHEMA = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS.values())

_SCHEMA = f"run_timestamp timestamp_ntz, {COUNTS_SCHEMA}, status string"
_HISTORY_LOAD_ID = 0


class RunLog:
    """The run log table at `<output>/run_log`, created on first use."""

    def __init__(self, output: Folder):
        self._spark = output.spark
        self._table = AppendTable(output / "run_log", _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def adopt(self, history: DataFrame) -> None:
        """Import the rows of an external run log as a one-time backfill."""
        self._table.append(history.to(self.read().schema), _HISTORY_LOAD_ID)

    def append(
        self,
        run_time: datetime,
        row_counts: Mapping[str, int],
        *,
        correcting: bool = False,
    ) -> None:
        """Append an entry unless `run_time` is already logged. Missing row counts default to 0.

        If `correcting` is True, log the run again when its latest entry has different counts.
        """
        entry = (
            run_time,
            *(row_counts.get(dataset, 0) for dataset in COUNT_COLUMNS),
            SUCCESS,
        )
        load_ids = self._table.loads()
        latest_entry = self._latest_entry(run_time) if load_ids else None
        if latest_entry is None or (correcting and latest_entry != entry):
            next_load_id = max(load_ids, default=_HISTORY_LOAD_ID) + 1
            self._table.append(
                literal_table(self._spark, [entry], _SCHEMA), next_load_id
            )

    def _latest_entry(self, run_time: datetime) -> tuple | None:
        run_timestamp = lit(run_time.isoformat()).cast("timestamp_ntz")
        entries = self._table.read_with_loads().filter(
            col("run_timestamp") == run_timestamp
        )
        return entries.orderBy(desc("load")).drop("load").first()
