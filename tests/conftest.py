import os

import pytest

from depotlens.session import build_session

SOURCE_TABLES = [
    "item_master", "warehouse_configs", "partners", "freight_tariffs", "demand_forecasts",
    "ledger_entries", "order_lines", "delivery_notes", "shipments", "work_requests",
    "workflow_actions", "tasks", "users", "price_lists", "task_deadlines", "web_orders",
]


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]", app_name="depotlens-tests", shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": str(work / "warehouse"),
            "spark.checkpoint.dir": str(work / "checkpoints"),
            "spark.driver.memory": "6g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
