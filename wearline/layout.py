"""Column roles and keys for a table of readings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace

TRAIN = "train"
TEST = "test"
TRUTH = "truth"

# Measures of the standard engine that carry almost no information about wear.
UNINFORMATIVE_MEASURES = (
    "ops_3",
    "sensor_1",
    "sensor_5",
    "sensor_6",
    "sensor_10",
    "sensor_16",
    "sensor_18",
    "sensor_19",
)


@dataclass(frozen=True)
class Layout:
    """Column names for a table with one row per machine and operating cycle.

    Attributes:
        unit: machine number; not unique across regimes and splits.
        cycle: operating cycle counter.
        regime: the operating regime within which readings are comparable.
        split: ``train`` for machines that ran to failure, ``test`` for those still in service.
        record: row id, used as a tiebreaker between readings of the same machine and cycle.
        loaded_at: ingestion timestamp of the reading.
        target: remaining useful life, in cycles.
        settings: operating conditions.
        sensors: measurements used to build trend features.
        known_regimes: expected values of ``regime``.
        scope: key columns that separate independent fleets, such as a delivery or upload id.
        units_span_regimes: treat equal unit numbers in different regimes as one machine.
    """

    unit: str = "unit_number"
    cycle: str = "time_in_cycles"
    regime: str = "subset"
    split: str = "split"
    record: str = "record_id"
    loaded_at: str = "loaded_at"
    target: str = "rul"
    settings: tuple[str, ...] = ("ops_1", "ops_2", "ops_3")
    sensors: tuple[str, ...] = tuple(f"sensor_{number}" for number in range(1, 22))
    known_regimes: tuple[str, ...] = ("FD001", "FD002", "FD003", "FD004")
    scope: tuple[str, ...] = ()
    units_span_regimes: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            if isinstance(value := getattr(self, field.name), list):
                object.__setattr__(self, field.name, tuple(value))

    @property
    def measures(self) -> list[str]:
        return [*self.settings, *self.sensors]

    @property
    def reading_columns(self) -> list[str]:
        """The columns of a reading, in file order."""
        return [self.unit, self.cycle, *self.measures, self.regime, self.split]

    @property
    def unit_key(self) -> list[str]:
        """The key columns that identify a machine."""
        regime_columns = [] if self.units_span_regimes else [self.regime]
        return [*self.scope, self.split, *regime_columns, self.unit]

    @property
    def series_order(self) -> list[str]:
        """The sort columns that order a machine's readings without ties."""
        regime_columns = [self.regime] if self.units_span_regimes else []
        return [self.cycle, *regime_columns, self.record]

    @property
    def reading_key(self) -> list[str]:
        """The unique key of a reading in clean data."""
        return [*self.scope, self.split, self.regime, self.unit, self.cycle]

    @property
    def truth_key(self) -> list[str]:
        """The join key between ground truth rows and test machines. Ground truth has no split."""
        return [*self.scope, self.regime, self.unit]

    @property
    def ids(self) -> list[str]:
        """The identifier columns, which are never used as model features."""
        return [self.record, *self.reading_key]

    def without(self, measures: Iterable[str]) -> Layout:
        """Return a copy of this layout without the given settings and sensors."""
        excluded = set(measures)
        return replace(
            self,
            settings=tuple(name for name in self.settings if name not in excluded),
            sensors=tuple(name for name in self.sensors if name not in excluded),
        )

    def within(self, scope_column: str, record_column: str) -> Layout:
        """Return a copy of this layout for a table with one independent fleet per value of ``scope_column``."""
        return replace(self, scope=(scope_column,), record=record_column)


ENGINES = Layout()
