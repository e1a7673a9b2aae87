"""Job configuration: export year, valid duration range, peak hour and courier levels."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from doorstep.errors import DoorstepError
from doorstep.functions.times import EXPORT_YEAR

SESSION_PREFIX = "spark.doorstep."

# Parser for each setting's string value.
PARSERS: dict[str, Callable[[str], Any]] = {
    "year": int,
    "min_minutes": float,
    "max_minutes": float,
    "peak_hour": int,
    "courier_levels": lambda value: tuple(map(int, value.split(","))),
}


@dataclass(frozen=True)
class Settings:
    """Configuration for the cleaning and staffing jobs.

    By default, deliveries shorter than a minute or longer than an eight-hour shift are treated
    as recording errors, and the peak hour is 18:00. Both duration bounds are inclusive.
    """

    year: int = EXPORT_YEAR
    min_minutes: float = 1.0
    max_minutes: float = 480.0
    peak_hour: int = 18
    courier_levels: tuple[int, ...] = (3, 5, 8, 10, 12, 15, 20, 25, 30)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "courier_levels", tuple(sorted(set(self.courier_levels)))
        )
        checks = {
            "The year must have four digits.": 1000 <= self.year <= 9999,
            "Duration bounds must be positive and in order.": (
                0 < self.min_minutes <= self.max_minutes
            ),
            "The peak hour must be 0 to 23.": 0 <= self.peak_hour <= 23,
            "Give one or more positive courier levels.": min(
                self.courier_levels, default=0
            )
            > 0,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise DoorstepError(" ".join(errors))

    @classmethod
    def of(cls, spark: SparkSession, settings: "Settings | None" = None) -> "Settings":
        """Return ``settings`` if provided, else defaults with ``spark.doorstep.*`` overrides."""
        if settings is not None:
            return settings
        overrides = {
            name: spark.conf.get(SESSION_PREFIX + name, None) for name in PARSERS
        }
        try:
            return cls(
                **{
                    name: PARSERS[name](value)
                    for name, value in overrides.items()
                    if value
                }
            )
        except ValueError as error:
            raise DoorstepError(f"A setting is not a number: {error}") from error
