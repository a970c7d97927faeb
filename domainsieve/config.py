"""Business settings for the monthly run. Every default can be overridden in code or from a JSON file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

# The advertiser's product codes for free offers and for each product group.
FREE_PRODUCTS = ("abc_life1_free", "abc_life2_free", "abc_life3_free")
PRODUCT_GROUPS = {
    "abc_life": ("abc_life1", "abc_life2"),
    "abc_health": ("abc_health1", "abc_health2", "abc_health3"),
}

# Grade labels sort from best to worst, so min() returns the best grade.
HIGH, MID, LOW = "1.high", "2.mid", "3.low"


@dataclass(frozen=True)
class CampaignPolicy:
    """Rules for filtering campaign results and classifying products.

    Retargeting is excluded because it only reaches people who have already responded.
    """

    excluded_types: Sequence[str] = ("retarget",)
    free_products: Sequence[str] = FREE_PRODUCTS
    product_groups: Mapping[str, Sequence[str]] = field(
        default_factory=PRODUCT_GROUPS.copy
    )
    other_group: str = "other"


@dataclass(frozen=True)
class TrafficBounds:
    """Inclusive bounds that filter out low-traffic domains, generic domains and those with implausible rates."""

    min_tps: float = 0.04
    max_tps: float = 55.0
    max_lead10k: float = 10.0
    max_cvr: float = 0.2
    days_per_month: int = 30
    hours_per_day: int = 12

    @property
    def hours_per_month(self) -> int:
        return self.days_per_month * self.hours_per_day

    @property
    def seconds_per_day(self) -> int:
        return self.hours_per_day * 3600

    @property
    def seconds_per_month(self) -> int:
        return self.hours_per_month * 3600


@dataclass(frozen=True)
class GradeRule:
    """Minimum tiles for ``grade``. A domain must meet ``filledform``, ``lead10k`` and any one of the other three."""

    grade: str
    filledform: int
    lead10k: int
    ctr: int
    cvr: int
    tps: int


HIGH_RULE = GradeRule(HIGH, filledform=8, lead10k=6, ctr=7, cvr=6, tps=8)
MID_RULE = GradeRule(MID, filledform=6, lead10k=6, ctr=5, cvr=4, tps=4)


@dataclass(frozen=True)
class GradingPolicy:
    """Ordered grading rules. A domain gets the grade of the first matching rule, or ``fallback`` if none match."""

    tiles: int = 10
    rules: Sequence[GradeRule] = (HIGH_RULE, MID_RULE)
    fallback: str = LOW


@dataclass(frozen=True)
class Settings:
    campaigns: CampaignPolicy = field(default_factory=CampaignPolicy)
    traffic: TrafficBounds = field(default_factory=TrafficBounds)
    grading: GradingPolicy = field(default_factory=GradingPolicy)

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Apply ``overrides`` to the default settings. Unknown keys raise ``TypeError`` to catch typos."""
        unknown_keys = set(overrides) - {"campaigns", "traffic", "grading"}
        if unknown_keys:
            raise TypeError(f"unknown settings: {sorted(unknown_keys)}")
        grading = dict(overrides.get("grading", {}))
        if "rules" in grading:
            grading["rules"] = tuple(GradeRule(**rule) for rule in grading["rules"])
        return cls(
            CampaignPolicy(**overrides.get("campaigns", {})),
            TrafficBounds(**overrides.get("traffic", {})),
            GradingPolicy(**grading),
        )


DEFAULTS = Settings()
