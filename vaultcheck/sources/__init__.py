"""Reading warehouse tables and catalog snapshots; writing histories and reports."""

from .warehouse import Warehouse
from .catalog import CatalogSnapshot

__all__ = ["Warehouse", "CatalogSnapshot"]
