import pytest

from ablens.llm.frames import BROADCAST_ROWS
from tests.helpers import LARGE_TABLE_CONF, settings


@pytest.fixture
def without_broadcasts(spark):
    """Force large-table query plans: use shuffle joins for all lookups and a hot key threshold of five rows."""
    with settings(spark, {**LARGE_TABLE_CONF, BROADCAST_ROWS: "-1"}):
        yield
