from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, reflect

from outlay.sources import files, workspace


def test_scratch_folders_are_unique_and_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(workspace.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first, second = (
        Path(workspace.create_scratch_folder(spark, "test")) for _ in range(2)
    )
    assert first != second
    assert first.parent == second.parent == Path(checkpoint_dir)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(mock_spark)


def test_create_temporary_folder_raises_if_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temporary_folder(spark, str(tmp_path))


@pytest.mark.parametrize("store", [workspace.checkpoint_counted, workspace.materialize])
@pytest.mark.parametrize("size", [0, 50])
def test_materialized_rows_are_counted_and_not_recomputed(spark, store, size):
    random_uuid = reflect(lit("java.util.UUID"), lit("randomUUID"))
    stored_df, row_count = store(spark.range(size).select(random_uuid.alias("u")))
    assert row_count == size
    assert len(set(stored_df.collect() + stored_df.select("u").collect())) == size


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert workspace.run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda size: 1 / size, [1, 0])
