"""Valid and rejected row counts for a table load."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.days import distinct_days_agg
from marketlake.operators.rules import REASON, get_rule_names
from marketlake.sources.scratch import held_with_summary

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of valid rows (`n_kept`, including any already loaded) and of rejects by reason."""

    table: str
    n_kept: int
    rejected: Mapping[str, int]

    @property
    def n_total(self) -> int:
        return self.n_kept + sum(self.rejected.values())

    def __str__(self) -> str:
        reasons = "".join(
            f", {n} {reason}" for reason, n in sorted(self.rejected.items())
        )
        return f"{self.table}: kept {self.n_kept} of {self.n_total} rows{reasons}"


def build_load_report(table: str, screened: DataFrame) -> LoadReport:
    """Count validated rows by rejection reason, then log and return the report."""
    counts = dict(screened.groupBy(REASON).count().collect())
    return _log_report(LoadReport(table, counts.pop(None, 0), counts))


@contextmanager
def held_batch(
    table: str, screened: DataFrame
) -> Iterator[tuple[DataFrame, list[str], LoadReport]]:
    """Materialize validated rows, computing their batch dates and load report in the same pass."""
    reject_exprs = {
        name: F.count_if(F.col(REASON) == name) for name in get_rule_names(screened)
    }
    batch_exprs = {
        "days": distinct_days_agg("batch_date"),
        "n_kept": F.count_if(F.isnull(REASON)),
    }
    with held_with_summary(screened, reject_exprs | batch_exprs) as (df, summary):
        reject_counts = {name: summary[name] for name in reject_exprs if summary[name]}
        yield df, summary["days"], _log_report(
            LoadReport(table, summary["n_kept"], reject_counts)
        )


def _log_report(report: LoadReport) -> LoadReport:
    logger.info("%s", report)
    return report
