"""Settings of one promotion: its calendar and the constants of its scoring rules.

Every job takes a :class:`PromotionSettings`; the defaults describe the promotion
that starts on 2025-09-01 and runs for 67 days after a 365-day history year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Calendar:
    """History year, snapshot day and promotion period around one anchor day.

    The history is the ``history_days`` before the anchor (less an optional
    buffer), the snapshot is taken on the anchor, and the promotion and the
    scoring window both last ``window_days`` from the anchor.
    """

    anchor: dt.date = dt.date(2025, 9, 1)
    history_days: int = 365
    window_days: int = 67
    buffer_days: int = 0

    @property
    def history_start(self) -> dt.date:
        return self.anchor - dt.timedelta(days=self.history_days + self.buffer_days)

    @property
    def history_end(self) -> dt.date:
        return self.anchor - dt.timedelta(days=self.buffer_days + 1)

    @property
    def snapshot_day(self) -> dt.date:
        return self.anchor - dt.timedelta(days=self.buffer_days)

    @property
    def promo_start(self) -> dt.date:
        return self.anchor

    @property
    def promo_end(self) -> dt.date:
        return self.anchor + dt.timedelta(days=self.window_days - 1)


# Level bands for milestone level-ups: (first level, last level or None, step).
# A level-up counts when the level reached is a multiple of the step of the
# band that holds the level before it.
MILESTONE_STEPS = (
    (1, 99, 5),
    (100, 199, 4),
    (200, 299, 3),
    (300, 399, 2),
    (400, 499, 2),
    (500, None, 1),
)

# Figures of the collection and their rarity: 9-11 common, 12-14 rare, 15-16 epic.
FIGURE_RARITY = {
    9: "common", 10: "common", 11: "common",
    12: "rare", 13: "rare", 14: "rare",
    15: "epic", 16: "epic",
}

# Reward tiers in the order their cumulative odds are tested.
TIERS = ("silver", "gold", "platinum", "diamond")

# Bundle letters of the price list and the chest tier each one grants.
BUNDLE_TIERS = {"G": "gold", "P": "platinum", "D": "diamond"}

# Round-number steps for prize values: 1, 5, 10, 50, 100, 500, then 1, 2.5 and 5
# times each power of ten from 1e3 to 1e9, then 1e10.
SNAP_STEPS = tuple(
    [1.0, 5.0, 10.0, 50.0, 100.0, 500.0]
    + [m * 10.0 ** e for e in range(3, 10) for m in (1.0, 2.5, 5.0)]
    + [1e10]
)


@dataclass(frozen=True)
class PromotionSettings:
    """Constants of the segmentation, reward and token rules."""

    calendar: Calendar = field(default_factory=Calendar)
    seed: int = 42

    # Purchase scoring and recency decay of the peak window.
    money_to_score: float = 0.12
    decay_rate: float = 0.07
    decay_shift: float = 100.0
    decay_floor: float = 0.5
    play_uplift: float = 1.2

    # Level baseline bet: base_bet x multiplier, halved for the starter levels.
    base_bet: float = 800.0
    starter_levels: tuple[int, int] = (1, 24)
    level_platform: int = 1
    level_group: int = 1

    # Score bands of the bet ratio: 0 and base^k for k in [k_lo, k_hi], capped by top.
    band_base_num: int = 3
    band_base_den: int = 2
    band_k_lo: int = -18
    band_k_hi: int = 20
    band_top: float = 1e9

    # Cohorts of the snapshot.
    nonpayer_min_level: int = 25
    lapse_days: int = 365

    # Loyalty overrides.
    override_tier: int = 3
    low_tier_min_purchase: float = 50.0
    gold_max_revenue: float = 50.0
    platinum_plus_max_revenue: float = 200.0
    gold_segment: int = 11
    platinum_plus_segment: int = 12
    default_segment: int = 1
    bucket_count: int = 100

    # Rewards. The hit factor multiplies the spins needed per win: at 2, spins win half as often.
    hit_factor: float = 1.0
    daily_cap: int = 2
    pool_slots: int = 250
    stage_thresholds: tuple[float, ...] = (0.125, 0.25, 0.5, 0.75, 1.0)
    rarity_factor: tuple[tuple[str, float], ...] = (("common", 0.85), ("rare", 1.0), ("epic", 1.15))

    # Tokens and cost reports.
    rankup_promo_id: int = 311
    rankup_action: int = 5
    rank_weight: tuple[tuple[str, float], ...] = (("common", 1.0), ("rare", 2.0), ("epic", 3.0))
    ranks: int = 5
    floor_figures: tuple[int, ...] = (9, 10, 12)
    floor_divisor: float = 3.0
    active_min_bets: int = 1000
    discount_min_spent: float = 50.0
    payout_digits: int = 5
    snap_tolerance: float = 0.05

    # Back-test reports.
    backtest_min_amount: float = 10.0
    level_bucket_width: int = 50


DEFAULT_SETTINGS = PromotionSettings()


def figure_counts() -> dict[str, int]:
    """Number of figures of each rarity."""
    counts: dict[str, int] = {}
    for rarity in FIGURE_RARITY.values():
        counts[rarity] = counts.get(rarity, 0) + 1
    return counts
