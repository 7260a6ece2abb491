"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from orderlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[4]", app_name="orderlake-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": warehouse, "spark.driver.memory": "4g"})
    yield session
    session.stop()
