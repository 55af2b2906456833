"""The grid monitor: one message stream feeding alerts, windowed aggregates and the landing table."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.analytics.quality import control_totals, union_with_label
from voltweave.functions.times import HOUR, MINUTE, SECOND
from voltweave.sinks.dated import DATE_COLUMN, with_date
from voltweave.sources.messages import decode_all_messages, decode_messages
from voltweave.streaming import rules
from voltweave.streaming.job import StreamJob
from voltweave.streaming.lookups import MonitorLookups

# Maps each monitor output to the column summed for its control total.
OUTPUT_MEASURES = {
    "faults": "consumption_mwh",
    "overvoltage": "avg_voltage_kv",
    "peak": "total_consumption_mwh",
    "rolling": "rolling_avg_consumption_mwh",
    "renewable": "renewable_generation_mwh",
    "landing": "consumption_mwh",
}
_PARTITION_COLUMNS = {"renewable": ["date"], "landing": [DATE_COLUMN]}

# Maps each tumbling-window output to its grouping key, measure and baseline columns.
WINDOW_OUTPUTS = {
    "overvoltage": ("node_id", "avg_voltage_kv", "overvoltage_threshold_kv"),
    "peak": ("region", "total_consumption_mwh", "peak_threshold_mwh"),
    "renewable": ("region", "renewable_generation_mwh", "total_generation_mwh"),
}

# With fewer consumers than this, materialising the decoded messages costs more than it saves.
_MIN_OUTPUTS_FOR_SHARED_DECODE = 3


@dataclass(frozen=True)
class MonitorSettings:
    """Thresholds and windows for the monitor's rules. Windows are start- or end-inclusive."""

    frequency_band: tuple[float, float] = rules.FREQUENCY_BAND
    overvoltage_window: timedelta = 5 * MINUTE
    overvoltage_factor: float = 1.15
    peak_window: timedelta = 15 * MINUTE
    peak_fraction: float = 0.8
    rolling_window: timedelta = 15 * MINUTE
    rolling_slide: timedelta = 5 * MINUTE
    renewable_window: timedelta = HOUR
    late_tolerance: timedelta = rules.LATE_TOLERANCE
    end_included: bool = False

    @classmethod
    def from_json(cls, text: str) -> "MonitorSettings":
        """Parse JSON settings such as ``{"peak_window": 60}``, with durations in seconds."""
        field_types = {field.name: field.type for field in fields(cls)}
        overrides = json.loads(text)
        durations = {
            k: v * SECOND
            for k, v in overrides.items()
            if field_types.get(k) is timedelta
        }
        return cls(**{**overrides, **durations})


@dataclass(frozen=True)
class _OutputBuilder:
    """Builds one output stream per method. Without ``decoded``, each decodes the fields it needs."""

    messages: DataFrame
    decoded: DataFrame | None
    lookups: MonitorLookups
    settings: MonitorSettings

    def _clocked(self, measure_col: str) -> DataFrame:
        """Return node readings of one measure. Malformed messages only advance the watermark."""
        columns = ["node_id", measure_col]
        watermark_args = (
            "event_time",
            self.settings.end_included,
            self.settings.late_tolerance,
        )
        if self.decoded is None:
            raw_df = self.messages.select("event_time", "body")
            return decode_messages(
                rules.with_window_time(raw_df, *watermark_args), columns
            )
        projected_df = self.decoded.select("event_time", "is_reading", *columns)
        return rules.with_window_time(projected_df, *watermark_args).filter(
            "is_reading"
        )

    def faults(self) -> DataFrame:
        readings = decode_messages(self.messages, rules.FAULT_FIELDS)
        return rules.detect_faults(readings, self.settings.frequency_band)

    def overvoltage(self) -> DataFrame:
        return rules.detect_sustained_overvoltage(
            self._clocked("voltage_kv"),
            self.lookups.nodes,
            self.lookups.nominal_voltages,
            self.settings.overvoltage_window,
            self.settings.overvoltage_factor,
        ).drop("reading_count")

    def peak(self) -> DataFrame:
        return rules.detect_peak_demand(
            self._clocked("consumption_mwh"),
            self.lookups.nodes,
            self.lookups.region_capacity,
            self.settings.peak_window,
            self.settings.peak_fraction,
        )

    def rolling(self) -> DataFrame:
        return rules.compute_sliding_avg_consumption(
            self._clocked("consumption_mwh"),
            self.settings.rolling_window,
            self.settings.rolling_slide,
        )

    def renewable(self) -> DataFrame:
        return rules.compute_renewable_mix(
            self._clocked("generation_mwh"),
            self.lookups.nodes,
            self.settings.renewable_window,
        )

    def landing(self) -> DataFrame:
        is_decoded = self.decoded is not None
        readings = (
            self.decoded.filter("is_reading")
            if is_decoded
            else decode_messages(self.messages)
        )
        return with_date(rules.enrich_readings(readings, self.lookups.nodes))


def monitor_job(
    messages: DataFrame,
    lookups: MonitorLookups,
    location: str,
    outputs: Sequence[str] = tuple(OUTPUT_MEASURES),
    settings: MonitorSettings = MonitorSettings(),
) -> StreamJob:
    """Build the monitor job with the selected outputs, each a table under ``location``.

    Parsing message bodies dominates the cost, so multiple outputs share the ``decoded`` table.
    Fault alerts always read directly from the source to minimise latency. Checkpoints record
    each output's source, so use the same ``outputs`` when resuming from a location.
    """
    job = StreamJob(messages.sparkSession, location)
    use_shared_decode = len(set(outputs) - {"faults"}) >= _MIN_OUTPUTS_FOR_SHARED_DECODE
    decoded_df = (
        job.relay("decoded", decode_all_messages(messages))
        if use_shared_decode
        else None
    )
    builder = _OutputBuilder(messages, decoded_df, lookups, settings)
    for name in outputs:
        if name not in OUTPUT_MEASURES:
            raise ValueError(
                f"unknown output {name}; choose from {', '.join(OUTPUT_MEASURES)}"
            )
        reads_relay = use_shared_decode and name != "faults"
        job.append(
            name,
            getattr(builder, name)(),
            _PARTITION_COLUMNS.get(name, ()),
            reads_relay,
        )
    return job


def get_monitor_totals(job: StreamJob) -> DataFrame:
    """Return the row count and control total for each of the six outputs."""
    output_dfs = {name: job[name] for name in OUTPUT_MEASURES}
    return control_totals(output_dfs, OUTPUT_MEASURES, "output_name")


def get_window_results(job: StreamJob) -> DataFrame:
    """Union the results of all ``WINDOW_OUTPUTS`` under a common schema."""

    def to_common_schema(name: str) -> DataFrame:
        renewable_pct = (
            F.col("renewable_pct")
            if name == "renewable"
            else F.lit(None).cast("double")
        )
        output_df = job[name].select("window_end", *WINDOW_OUTPUTS[name], renewable_pct)
        return output_df.toDF(
            "window_end", "subject", "measure", "base", "renewable_pct"
        )

    return union_with_label(
        {name: to_common_schema(name) for name in WINDOW_OUTPUTS}, "output_name"
    )
