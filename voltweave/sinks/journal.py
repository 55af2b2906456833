"""Write-ahead logging for crash-safe changes across multiple files or tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltweave.filesystem import Location
from voltweave.sinks.tables import replace_table


@dataclass(frozen=True)
class WriteAheadLog:
    """A directory-backed log that fully stages each numbered change before applying it.

    The apply step reads only from the log, so it can be retried until it succeeds. Each change
    overwrites the previous change's staged tables. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return replace_table(df, f"{self.path}/{name}", partition_by)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def number(self) -> int:
        """Return the pending change's sequence number, or the next one if none is pending."""
        return self._state()["number"]

    def change(
        self,
        prepare: Callable[[], object],
        apply: Callable[[object], None],
        number: int | None = None,
    ) -> None:
        """Apply a new change or resume the pending one, unless ``number`` is already committed.

        The result of ``prepare`` is persisted as JSON and passed to ``apply``.
        """
        state = self._state()
        number = state["number"] if number is None else number
        if number < state["number"]:
            return
        if "note" not in state:
            self._record(number=number, note=prepare())
        self.finish(apply)

    def finish(self, apply: Callable[[object], None]) -> None:
        """Apply the pending change, if there is one."""
        state = self._state()
        if "note" in state:
            apply(state["note"])
            self._record(number=state["number"] + 1)

    def _file(self) -> Location:
        return Location(self.spark, f"{self.path}/state.json")

    def _state(self) -> dict:
        return json.loads(self._file().read_text() or '{"number": 0}')

    def _record(self, **state: object) -> None:
        self._file().write_text(json.dumps(state))
