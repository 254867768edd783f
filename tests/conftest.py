import pytest

from support import data_dir, duck

from quaymart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="quaymart-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_duck(small_root):
    return duck(small_root)
