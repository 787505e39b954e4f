"""Tests for the refresh job with deletion tracking."""

import pytest

from holdlog.jobs.refresh import import_history
from holdlog.jobs.tracking import track_polls
from holdlog.plans.refresh import tracked_holds
from holdlog.sources.dataset import Dataset
from tests.builders import CATALOG, make_poll, make_run, version, write_dataset
from tests.compare import assert_rows_equal
from tests.failures import stopped_at_write

LOGGED_VERSIONS = [version(1, 5), version(2, 5, is_deleted=1, deleted_epoch=6)]
RUNS = [
    make_run(10),
    make_run(20),
    make_run(30, finished=False),
    make_run(40),
    make_run(50, finished=False),
]
POLLS = [
    make_poll(10, 3),
    make_poll(10, 3),
    make_poll(10, 4),
    make_poll(30, 4),
    make_poll(10, 5),
    make_poll(60, 5),
    make_poll(40, 6),
]
EXPECTED = [
    (1, 5, 1, 10),
    (2, 5, 1, 6),
    (3, 10, 1, 20),
    (4, 10, 1, 40),
    (5, 10, 0, None),
    (6, 40, 0, None),
]


@pytest.mark.parametrize("pauses", [[60], [10, 20, 40, 60]])
def test_hold_stays_deleted_until_it_reappears_in_a_poll(spark, tmp_path, pauses):
    source_dir = write_dataset(
        tmp_path / "source",
        hold_history=LOGGED_VERSIONS,
        poll_runs=RUNS,
        hold_polls=POLLS,
        **CATALOG,
    )
    dataset = Dataset(spark, source_dir)
    paths = (str(tmp_path / "history"), str(tmp_path / "tracking"))

    def track_until(max_run_epoch):
        track_polls(
            *(
                df.where(f"run_epoch <= {max_run_epoch}")
                for df in (dataset.polls, dataset.runs)
            ),
            dataset,
            *paths,
        )

    import_history(dataset.history, paths[0])
    # The first write stores the history versions and the second stores the deletions.
    with stopped_at_write(2):
        track_until(pauses[0])
    for max_run_epoch in pauses:
        track_until(max_run_epoch)
    files_before = set(tmp_path.rglob("*"))
    track_until(20)
    assert set(tmp_path.rglob("*")) == files_before
    current_df = tracked_holds(spark, *paths)
    assert_rows_equal(
        current_df.select("hold_id", "modified_epoch", "is_deleted", "deleted_epoch"),
        EXPECTED,
    )
