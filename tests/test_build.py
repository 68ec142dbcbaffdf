"""End-to-end job tests, from CSV files to validated marts."""

from dataclasses import replace
from datetime import datetime

import pytest
from tallyhouse.plans import customers, dimensions
from tallyhouse.plans.models import HISTORY, MODELS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schemas import SEED
from tests.compare import assert_same_rows
from tests.marketplace import clean_tables, item, write_csv

DAYS = ["2017-04-30", "2017-05-01", "2017-06-20"]
MAY_1 = datetime(2017, 5, 1)
MAY_2 = datetime(2017, 5, 2)
JUNE_21 = datetime(2017, 6, 21)
DAILY_HISTORY = [
    ("u1", "alto", MAY_1, MAY_2),
    ("u1", "novo", MAY_2, None),
    ("u2", "alto", MAY_1, None),
    ("u3", "alto", JUNE_21, None),
]


@pytest.fixture
def source(tmp_path):
    return write_csv(tmp_path / "csv", clean_tables())


def collect_history(warehouse):
    history_df = warehouse.table(HISTORY).read()
    return history_df.select(
        "customer_unique_id", "customer_city", "valid_from", "valid_to"
    ).collect()


def test_registered_views_match_their_models(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=None, exports=awkward_dir
    )
    warehouse.table(SEED).replace(Exports(spark, awkward_dir).seed())
    warehouse.expose_models()
    for name in (name for name, model in MODELS.items() if not model.is_stored):
        view_df = warehouse.by_name(name)
        model_df = warehouse.star()[name]
        assert view_df.dtypes == model_df.dtypes
        assert_same_rows(view_df.collect(), model_df.collect())
