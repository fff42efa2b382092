"""Table storage and transactional writes."""

from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Transaction, Warehouse, create_tables
from tallyhouse.warehouse.tables import Tables

__all__ = ["Snapshot", "Tables", "Transaction", "Warehouse", "create_tables"]
