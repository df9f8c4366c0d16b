"""Declared schemas of the warehouse facts and the promotion settings tables."""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
}


def _struct(spec: str) -> T.StructType:
    """Build a StructType from ``name TYPE`` pairs separated by commas."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip().upper()], True))
    return T.StructType(fields)


FACT_SCHEMAS = {
    "spins": (
        "event_id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, day DATE, level INT, bet BIGINT, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "spin_totals": "user_id BIGINT, day DATE, level INT, bet_total BIGINT, bet_count BIGINT",
    "purchases": (
        "event_id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, day DATE, level INT, status INT, "
        "amount DECIMAL(18,2), offer_coins BIGINT, balance_before BIGINT, balance_after BIGINT, sku STRING"
    ),
    "play_events": (
        "event_id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, day DATE, kind STRING, level INT, "
        "item_id INT, rank INT, promo_id INT, action INT, loaded_at TIMESTAMP_NTZ"
    ),
    "user_snapshot": (
        "user_id BIGINT, day DATE, level INT, login_recency INT, purchase_recency INT, "
        "purchase_count BIGINT, purchase_max DECIMAL(18,2), loyalty_tier INT"
    ),
}

SETTINGS_SCHEMAS = {
    "levels": "level INT, multiplier DOUBLE, platform INT, group_id INT",
    "offers": "price INT, coins BIGINT, bundle_code STRING, tokens BIGINT",
    "segment_rules": (
        "rule_order INT, segment INT, name STRING, is_payer INT, max_login_recency INT, "
        "effort_lo DOUBLE, effort_hi DOUBLE, bucket_lo INT, bucket_hi INT, level_lo INT, level_hi INT, "
        "base_effort DOUBLE, uplift_buffer DOUBLE, extra_buffer DOUBLE, effort_platinum DOUBLE"
    ),
    "reward_odds": (
        "trigger STRING, segment_lo INT, segment_hi INT, ratio_lo DOUBLE, ratio_hi DOUBLE, "
        "hit_rate DOUBLE, silver DOUBLE, gold DOUBLE, platinum DOUBLE, diamond DOUBLE"
    ),
    "chest_pool": (
        "tier STRING, slot INT, item_9 BIGINT, item_10 BIGINT, item_11 BIGINT, item_12 BIGINT, "
        "item_13 BIGINT, item_14 BIGINT, item_15 BIGINT, item_16 BIGINT, common_stacks BIGINT, "
        "rare_stacks BIGINT, epic_stacks BIGINT, common_total BIGINT, rare_total BIGINT, epic_total BIGINT"
    ),
    "token_settings": (
        "segment INT, tier STRING, token_probability DOUBLE, tokens BIGINT, rankup_plays INT, "
        "bet_1 BIGINT, bet_2 BIGINT, bet_3 BIGINT, ev_1 DOUBLE, ev_2 DOUBLE, ev_3 DOUBLE"
    ),
    "reel_prizes": (
        "segment INT, reel INT, position INT, label STRING, reward_type STRING, item_type STRING, "
        "value DOUBLE, probability DOUBLE"
    ),
}

# Columns that must never be null in each settings table.
SETTINGS_REQUIRED = {
    "levels": ("level", "multiplier", "platform", "group_id"),
    "offers": ("price", "coins", "tokens"),
    "segment_rules": (
        "rule_order", "segment", "name", "is_payer", "max_login_recency", "effort_lo", "effort_hi",
        "bucket_lo", "bucket_hi", "level_lo", "level_hi", "base_effort", "uplift_buffer",
        "extra_buffer", "effort_platinum",
    ),
    "reward_odds": ("trigger", "segment_lo", "segment_hi", "silver", "gold", "platinum", "diamond"),
    "chest_pool": ("tier", "slot"),
    "token_settings": ("segment", "tier", "token_probability", "tokens", "rankup_plays", "bet_1", "bet_2", "bet_3"),
    "reel_prizes": ("segment", "reel", "position", "label", "value", "probability"),
}

DDL = {**FACT_SCHEMAS, **SETTINGS_SCHEMAS}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a table."""
    return _struct(DDL[name])

#: What one medal is worth, by segment and rarity.
MEDAL_VALUES = "segment BIGINT, rarity STRING, coins BIGINT"
