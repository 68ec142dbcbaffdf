from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.operators import windows
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import scratch_scope
from tests.marketplace import edge_case_tables, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session whose time zone has a DST gap at midnight, to expose expressions that depend on the time zone."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture(scope="session", autouse=True)
def cut_small_tables_too():
    """Lower the minimum block size so that small test tables also exercise window splitting."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(windows, "FEWEST_BLOCK_ROWS", 5)
        yield


@pytest.fixture(autouse=True)
def remove_scratch_tables():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})
