"""Validate model settings before training, rejecting unknown names and out-of-range values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import fields, replace
from typing import Any, TypeVar

Settings = TypeVar("Settings")


def require_between(lower: float, upper: float = math.inf, **values: Any) -> None:
    """Raise :class:`ValueError` unless every value is a number in ``[lower, upper]``."""
    for name, value in values.items():
        if not isinstance(value, (int, float)) or not lower <= value <= upper:
            raise ValueError(
                f"{name} must lie between {lower:g} and {upper:g}, not {value!r}"
            )


def require_positive(upper: float = math.inf, **values: Any) -> None:
    """Raise :class:`ValueError` unless every value is a number in ``(0, upper]``."""
    require_between(0, upper, **values)
    for name, value in values.items():
        if value == 0:
            raise ValueError(f"{name} must be above 0")


def require_whole(lower: int, upper: float = math.inf, **values: Any) -> None:
    """Raise :class:`ValueError` unless every value is an integer in ``[lower, upper]``."""
    require_between(lower, upper, **values)
    for name, value in values.items():
        if not isinstance(value, int):
            raise ValueError(f"{name} must be a whole number, not {value!r}")


def override_settings(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of the ``settings`` dataclass with ``overrides``, rejecting unknown fields."""
    field_names = [field.name for field in fields(settings)]
    if unknown_names := sorted(set(overrides) - set(field_names)):
        raise ValueError(f"Unknown settings {unknown_names}; there are {field_names}")
    return replace(settings, **overrides)
