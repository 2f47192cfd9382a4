import pytest

from tests.hostile_data import write_empty_dataset, write_adversarial_dataset
from tests.support import LARGE_SCALE_CONF, create_session_with_conf
from tillhouse.session import build_session
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session configured to run the large-scale code paths on small inputs."""
    return create_session_with_conf(spark, LARGE_SCALE_CONF)


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, spark, as_if_large):
    """A session parametrized over both code paths of size-dependent operators."""
    return spark if request.param == "small" else as_if_large


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_adversarial_dataset(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def hostile(spark, hostile_dir):
    return Dataset(spark, hostile_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))
