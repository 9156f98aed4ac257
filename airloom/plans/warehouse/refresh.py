"""End-to-end hourly refresh pipeline."""

from collections.abc import Callable

from airloom.plans.cleaning.rebuild import CleanZone
from airloom.plans.warehouse.loading import Warehouse
from airloom.plans.warehouse.relational import RelationalWarehouse
from airloom.sources.raw_zone import RawZone


def refresh(
    extract: Callable[[RawZone], object],
    raw_zone: RawZone,
    clean_zone: CleanZone,
    warehouse: Warehouse | RelationalWarehouse,
) -> None:
    """Extract, clean and load. A failed stage aborts the run without rolling back what earlier stages published."""
    extract(raw_zone)
    clean_zone.rebuild(raw_zone.files())
    warehouse.load_clean_table(clean_zone.readings())
