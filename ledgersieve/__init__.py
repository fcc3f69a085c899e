"""Audit analytics on Spark: full-population screening of awards, orders, invoices and entries."""

from ledgersieve.session import build_session
from ledgersieve.sources.extract import Extract
from ledgersieve.sources.warehouse import Warehouse
from ledgersieve.thresholds import AwardScope, Thresholds

__all__ = ["AwardScope", "Extract", "Thresholds", "Warehouse", "build_session"]
