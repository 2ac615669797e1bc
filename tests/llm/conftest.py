import pytest

from outlay.llm import broadcasts
from outlay.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch, configure):
    """Run a test with both plans: broadcast, and shuffle as if all data-dependent inputs were too big to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(broadcasts, "MOST_LISTED", 0)
        monkeypatch.setattr(broadcasts, "MOST_CELLS", 1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})
