import pytest

from domus.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, "domus-llm-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
