"""Auction attribution analytics on Spark.

Measures how much value a referring traffic source brings to a group of
auction houses: tracked bids are matched to each house's bid ledger,
attributed to a source, settled against recorded wins, and summarised as
price tiers, price uplift, a conversion funnel and monthly platform fees.
"""

from gavel.settings import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
