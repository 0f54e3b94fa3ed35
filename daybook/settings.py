"""Firm-specific configuration that no input table provides. Defaults are empty so they cannot be mistaken for real values."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class FilingRules:
    """Codes and contract terms required for large-trader records.

    `exchange_codes` is keyed by market. `exercise_styles` (`A` or `E`) and `months_to_underlying` (the months between
    the expiry of an option and that of its underlying future) are keyed by product code.
    """

    firm_code: str | None = None
    exchange_codes: Mapping[str, str] = field(default_factory=dict)
    exercise_styles: Mapping[str, str] = field(default_factory=dict)
    months_to_underlying: Mapping[str, int] = field(default_factory=dict)
    strike_decimals: int | None = None


@dataclass(frozen=True)
class Settings:
    """Firm-specific settings. `closed_folders` maps each retired drop folder to its last business date."""

    closed_folders: Mapping[str, date] = field(default_factory=dict)
    filing: FilingRules = field(default_factory=FilingRules)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        sections = tomllib.loads(text)
        return cls(**sections | {"filing": FilingRules(**sections.get("filing", {}))})
