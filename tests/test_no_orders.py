"""Jobs over a shop that has no orders yet."""

from __future__ import annotations

from decimal import Decimal
from orderlake.plans.loading import Warehouse, refresh_dimensions
from orderlake.plans.upkeep import rebuild_reports
from orderlake.schemas import INVENTORY, PRODUCTS


def test_reports_are_rebuilt_empty(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path))
    refresh_dimensions(spark.createDataFrame([], PRODUCTS), spark.createDataFrame([], INVENTORY), warehouse)
    found = rebuild_reports(spark, warehouse).collect()
    assert len(found) == 5 and all(row["row_count"] == 0 and row["control_total"] == Decimal("0.00") for row in found)
