import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

PROJECT_TABLES = ["plans", "accounts", "customers", "subscriptions", "subscription_extracts", "invoices", "payments",
                  "refunds", "sales_reps", "sales_targets", "crm_pages", "product_events"]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("ledgerflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder + "/checkpoints")
    yield session
    session.stop()
