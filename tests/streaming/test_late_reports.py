"""Test the state of the stored tables between micro-batches as late and revised reports arrive."""

from itertools import count

import pytest

from outlay.schemas import CONTRACT_UPDATES_SCHEMA
from outlay.streaming import timelines
from outlay.streaming.job import read_file_stream
from tests.builders import index_by_key, contract, feed_timestamp, update, write_parquet


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Provide a function that runs a job on one micro-batch of reports and returns the updated result."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    batch_ids = count()

    def run_batch(job, *reports):
        write_parquet(
            input_dir / f"{next(batch_ids)}.parquet", reports, CONTRACT_UPDATES_SCHEMA
        )
        return job.catch_up(
            read_file_stream(spark, str(input_dir), CONTRACT_UPDATES_SCHEMA),
            partitions=2,
        )

    return run_batch


def test_late_report_updates_one_status_change_and_retracts_another(
    spark, tmp_path, deliver
):
    job = timelines.StatusChanges(spark, str(tmp_path))
    columns = ("update_id", "new_status", "old_since")
    changes_df = deliver(
        job,
        update(1, 1),
        update(2, 5, status="Suspended"),
        update(3, 9, status="Completed"),
    )
    assert index_by_key(changes_df, *columns) == {
        2: ("SUSPENDED", feed_timestamp(1)),
        3: ("COMPLETED", feed_timestamp(5)),
    }
    changes_df = deliver(
        job, update(4, 3, delay=50, status="Suspended"), update(5, 4, status=None)
    )
    assert index_by_key(changes_df, *columns) == {
        4: ("SUSPENDED", feed_timestamp(1)),
        3: ("COMPLETED", feed_timestamp(3)),
    }


def test_late_report_merges_two_sessions(spark, tmp_path, deliver):
    job = timelines.ReportingSessions(spark, str(tmp_path))
    sessions_df = deliver(job, update(1, 0), update(2, 30), update(3, 60.001))
    assert index_by_key(sessions_df, "spell_start", "report_count") == {
        feed_timestamp(0): 2,
        feed_timestamp(60.001): 1,
    }
    assert index_by_key(deliver(job, update(4, 45)), "spell_start", "report_count") == {
        feed_timestamp(0): 4
    }


def test_contract_is_flagged_silent_when_other_contracts_advance_event_time(
    spark, tmp_path, deliver
):
    job = timelines.StalledContracts(spark, str(tmp_path))
    assert (
        deliver(
            job,
            update(1, 0),
            update(2, 0, contractid="B"),
            update(3, 59, contractid="B"),
        ).collect()
        == []
    )
    stalled_df = deliver(job, update(4, 60, contractid="C"))
    assert index_by_key(stalled_df, "contract_id", "reason") == {
        "A": "silent",
        "B": "no_progress",
    }


def test_writes_state_only_for_contracts_in_current_batch(spark, tmp_path, deliver):
    job = timelines.StalledContracts(spark, str(tmp_path))
    deliver(job, *[update(n, contractid=str(n)) for n in range(20)])
    assert deliver(job, update(20, 60)).count() == 20
    assert job.standings.stored_rows(after=1).count() == 1
