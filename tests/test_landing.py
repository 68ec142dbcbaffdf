import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.sources.raw_zone import RawZone
from tests.marketplace import clean_tables, item, write_csv


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"), database=tmp_path.name)


@pytest.fixture
def source(tmp_path):
    return write_csv(tmp_path / "csv", clean_tables())


def test_declare_rejects_database_owned_by_another_zone(spark, zone, tmp_path):
    zone.declare(["orders"])
    with pytest.raises(ValueError, match="already stands for"):
        RawZone(spark, str(tmp_path / "other"), zone.database.name).declare()
