from types import SimpleNamespace

import pytest

from daybook.concurrency import run_concurrently
from daybook.workspace import SHARED_FOLDER_SETTING, get_shared_folder, stage_and_count


class UnconfiguredContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def unconfigured_session(master):
    return SimpleNamespace(conf={}, sparkContext=UnconfiguredContext(master))


def test_staging_writes_to_configured_shared_folder(spark):
    staged_df, count = stage_and_count(spark.range(5))
    assert count == staged_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_only_local_session_falls_back_to_temp_folder():
    local_session = unconfigured_session("local[2]")
    assert (
        get_shared_folder(local_session)
        == get_shared_folder(local_session)
        == local_session.sparkContext.folder
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(unconfigured_session("yarn"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]
