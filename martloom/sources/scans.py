"""Scan results for source pages and files: parsed rows and a validation result per input."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martloom.storage.folders import Folder
from martloom.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

OK = "ok"
API_ERROR = "api_error"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMN = "missing_column"

_MAX_EXAMPLES = 10


@dataclass(frozen=True)
class ScanResult:
    """The result of scanning multiple inputs. An invalid input does not block the others.

    Attributes:
        rows: Records from inputs with status `OK`, as strings, with their `src_order`.
        verdicts: One validation result per input: `input_id`, `input_name`, `run_date`, `status`,
            `missing_columns`, and a human-readable `reason`.
    """

    rows: DataFrame
    verdicts: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter(col("status") != OK)


def report_rejected(rejected: DataFrame, folder: Folder) -> list[str]:
    """Write rejected inputs and their reasons to a table, then log and return a summary.

    The summary lists the first few inputs, the total count and the location of the full report.
    """
    report = VersionedTable(folder)
    report.replace(rejected)
    report_df = report.read()
    examples = (
        report_df.orderBy("run_date", "input_name").limit(_MAX_EXAMPLES).collect()
    )
    lines = [f"{row.input_name}: {row.status} ({row.reason})" for row in examples]
    if lines:
        lines.append(f"{report_df.count()} in all, listed in {report.location()}")
        logger.warning("Rejected %s", "; ".join(lines))
    return lines
