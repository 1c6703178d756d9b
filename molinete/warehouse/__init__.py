"""Storage layer for warehouse tables."""

from molinete.warehouse.fold import Fold
from molinete.warehouse.layout import Warehouse
from molinete.warehouse.table import LoadMode, Table
from molinete.warehouse.versions import Batch

__all__ = ["Batch", "Fold", "LoadMode", "Table", "Warehouse"]
