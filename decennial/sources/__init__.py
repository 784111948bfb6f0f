"""Raw delivery tables and their parsing."""

from decennial.sources.tables import Deliveries, read_table

__all__ = ["Deliveries", "read_table"]
