"""Write a parsed delivery to the typed table and its quarantine partition in a single pass."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from voltweave.sinks.tables import rebalance_and_sort, replace_table
from voltweave.sources.csv_lines import HEADER, ORIGIN_COLUMNS, VALIDATION_COLUMNS

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
SET_ASIDE = "set_aside"


def is_accepted() -> Column:
    """Return whether a parsed line passed validation."""
    return F.col("reason").isNull()


def is_rejected() -> Column:
    """Return whether a parsed line is a data line that failed validation."""
    return F.col("reason") != HEADER


def accepted_rows(lines: DataFrame, with_origin: bool = False) -> DataFrame:
    """Return a stored load's accepted rows, optionally with their source file and line number."""
    retained_columns = ORIGIN_COLUMNS if with_origin else []
    accepted_df = lines.filter(F.col("outcome") == ACCEPTED)
    return accepted_df.drop(
        "outcome",
        *[name for name in VALIDATION_COLUMNS if name not in retained_columns]
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return a stored load's raw rejected lines, with the reason and invalid field position."""
    return lines.filter((F.col("outcome") == SET_ASIDE) & is_rejected()).select(
        *VALIDATION_COLUMNS
    )


@dataclass(frozen=True)
class StoredLoad:
    """All stored lines of a delivery, with counts of accepted and rejected data lines."""

    lines: DataFrame
    accepted: int
    rejected: int

    def rows(self, with_origin: bool = False) -> DataFrame:
        return accepted_rows(self.lines, with_origin)

    def rejects(self) -> DataFrame:
        return rejected_lines(self.lines)


def store_load(
    parsed_df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> StoredLoad:
    """Write parsed lines to ``path``, overwriting any previous load.

    Valid rows go to the ``outcome=accepted`` partition; headers and rejected lines go to
    ``outcome=set_aside``. A single write produces both, so each line is parsed once and both
    partitions always come from the same run.
    """
    lines = parsed_df.withColumns(
        {
            "outcome": F.when(is_accepted(), ACCEPTED).otherwise(SET_ASIDE),
            "line_text": F.when(~is_accepted(), F.col("line_text")),
            **{name: F.when(is_accepted(), F.col(name)) for name in partition_by},
        }
    )
    partition_columns = ["outcome", *partition_by]
    if partition_by:
        lines = rebalance_and_sort(lines, partition_columns, sort_by)
    observation = Observation()
    observed_df = lines.observe(
        observation,
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(is_rejected()).alias("rejected"),
    )
    load = StoredLoad(
        replace_table(observed_df, path, partition_columns), **observation.get
    )
    level = logging.WARNING if load.rejected else logging.INFO
    log.log(
        level, "%s: %d lines loaded, %d rejected", path, load.accepted, load.rejected
    )
    return load
