"""Retail sales reports, demand forecasts, stock alerts and anomaly detection on Spark."""

from tallyshelf.periods import Period
from tallyshelf.session import build_session
from tallyshelf.store import Store

__all__ = ["Period", "Store", "build_session"]
