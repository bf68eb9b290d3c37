import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Return a session with few shuffle partitions, which keeps tests on these tiny tables fast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session
