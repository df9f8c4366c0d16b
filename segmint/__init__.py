"""segmint: user segmentation and promotion reward analytics on Spark DataFrames.

Jobs read warehouse fact tables (spins, daily bet totals, purchases, play
events, user snapshots) and small settings tables, and return DataFrames:
each payer's peak purchase window, effort scores, rule-based segments,
rewards for recorded events, progress per figure, token grants and cost
reports.
"""

from .config import DEFAULT_SETTINGS, Calendar, PromotionSettings

__all__ = ["Calendar", "PromotionSettings", "DEFAULT_SETTINGS"]
