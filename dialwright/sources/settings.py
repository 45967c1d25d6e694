"""Call sheet settings and their JSON overrides."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    json_object_keys,
    lit,
    nullifzero,
    to_json,
    when,
)

from dialwright.functions.json_text import (
    is_single_json_value,
    json_fields,
    json_number,
)
from dialwright.functions.numbers import finite, whole_number
from dialwright.functions.scoring import DEFAULT_THRESHOLDS, DEFAULT_WEIGHTS
from dialwright.sources import files
from dialwright.sources.workspace import materialize_with_metrics

DEFAULT_CAPACITY = 25
WEIGHT_KEYS = ("weight_engagement", "weight_ltv", "weight_fit")
THRESHOLD_KEYS = ("tier_1_threshold", "tier_2_threshold")

_NUMERIC_KEYS = (*WEIGHT_KEYS, *THRESHOLD_KEYS)


class SettingsError(ValueError):
    """Raised when call sheet settings cannot be parsed or fail validation."""


@dataclass(frozen=True)
class SheetSettings:
    """Scoring and capacity settings for a call sheet.

    Weights are used as given, not normalised. A ``default_capacity`` of 0 or None disables the
    per-rep cap.
    """

    weight_engagement: float = DEFAULT_WEIGHTS[0]
    weight_ltv: float = DEFAULT_WEIGHTS[1]
    weight_fit: float = DEFAULT_WEIGHTS[2]
    tier_1_threshold: float = DEFAULT_THRESHOLDS[0]
    tier_2_threshold: float = DEFAULT_THRESHOLDS[1]
    default_capacity: int | None = DEFAULT_CAPACITY

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name in _NUMERIC_KEYS and not _is_finite_number(value):
                raise SettingsError(f"{name} must be a number, not {value!r}")
        if self.default_capacity is not None:
            _parse_capacity(self.default_capacity)

    @property
    def weights(self) -> tuple[float, float, float]:
        """The engagement, lifetime value and fit weights."""
        return (
            float(self.weight_engagement),
            float(self.weight_ltv),
            float(self.weight_fit),
        )

    @property
    def thresholds(self) -> tuple[float, float]:
        """The minimum scores for tiers 1 and 2."""
        return float(self.tier_1_threshold), float(self.tier_2_threshold)

    @property
    def cap(self) -> int | None:
        """The maximum number of calls per rep, or None if there is no limit."""
        return int(self.default_capacity) if self.default_capacity else None

    @classmethod
    def from_json(cls, text: str) -> SheetSettings:
        """Parse settings from a JSON object, overriding the defaults and ignoring unknown keys."""
        known_keys = {field.name for field in fields(cls)}
        return cls(
            **{
                key: value
                for key, value in _parse_json_object(text).items()
                if key in known_keys
            }
        )


def _parse_json_object(text: str) -> dict:
    try:
        config = json.loads(text)
    except ValueError as error:
        raise SettingsError(f"the settings are not readable JSON: {error}") from error
    if not isinstance(config, dict):
        raise SettingsError("the settings must be a JSON object")
    return config


def _is_finite_number(value: object) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def _parse_capacity(value: object) -> int:
    if not _is_finite_number(value) or value < 0 or value != int(value):
        raise SettingsError(f"a capacity must be a whole number from 0, not {value!r}")
    return int(value)


DEFAULT_SETTINGS = SheetSettings()


def read_settings_file(spark: SparkSession, path: str | None) -> SheetSettings:
    """Read settings from a JSON file, falling back to the defaults if it is missing."""
    if path is None or not files.exists(spark, path):
        return DEFAULT_SETTINGS
    return SheetSettings.from_json(files.read_text(spark, path))


def parse_sheet_configs(configs: DataFrame) -> DataFrame:
    """Parse ``config_json`` into weights, thresholds and ``cap`` for each ``config_name``.

    Raises:
        SettingsError: A config violates the ``SheetSettings`` rules. The message names the config.
    """
    config_json = col("config_json")
    config = json_fields(config_json, vars(DEFAULT_SETTINGS))

    def get_setting(key: str) -> Column:
        override = when(
            array_contains(json_object_keys(config_json), key), json_number(config[key])
        )
        return finite(override.otherwise(float(getattr(DEFAULT_SETTINGS, key))))

    capacity = get_setting("default_capacity")
    capacity_is_null = (
        coalesce(to_json(config["default_capacity"]), lit("null")) == "null"
    )
    rules = {
        "be a readable JSON object": is_single_json_value(config_json)
        & config["_corrupt_record"].isNull(),
        **{
            f"give {key} as a number": get_setting(key).isNotNull()
            for key in _NUMERIC_KEYS
        },
        "give a whole capacity from 0": capacity_is_null
        | ((capacity >= 0) & (capacity % 1 == 0)),
    }
    failed_rule = coalesce(
        *(when(~is_valid.eqNullSafe(True), rule) for rule, is_valid in rules.items())
    )
    parsed = configs.select(
        "config_name",
        *(get_setting(key).alias(key) for key in _NUMERIC_KEYS),
        nullifzero(whole_number(capacity)).alias("cap"),
        concat(lit("the settings "), "config_name", lit(" must "), failed_rule).alias(
            "complaint"
        ),
    )
    settings, (error_message,) = materialize_with_metrics(
        parsed, "settings", F.min("complaint")
    )
    if error_message:
        raise SettingsError(error_message)
    return settings.drop("complaint")


def get_territory_capacities(configs: DataFrame, config_name: str) -> dict[str, int]:
    """Return the per-rep call capacities set under ``territories`` in the named config, if any."""
    config_row = configs.filter(col("config_name") == config_name).first()
    territories = (
        _parse_json_object(config_row["config_json"]).get("territories")
        if config_row
        else None
    )
    return {
        territory: _parse_capacity(entry["capacity"])
        for territory, entry in (territories or {}).items()
        if isinstance(entry, dict) and entry.get("capacity") is not None
    }
