"""Tests for poll archiving."""

import pytest

from holdlog.jobs.polling import archive_poll
from holdlog.plans.audits import poll_audit
from holdlog.plans.shelves import poll_differences
from holdlog.schemas import HOLDS
from holdlog.sources.dataset import Dataset
from tests.builders import make_df, make_hold
from tests.compare import assert_rows_equal
from tests.failures import stopped_at_write


@pytest.fixture
def archive(spark, tmp_path):
    def archive_holds(run_epoch, *holds):
        dataset = Dataset(spark, str(tmp_path))
        archive_poll(
            make_df(spark, HOLDS, holds),
            dataset.path("hold_polls"),
            dataset.path("poll_runs"),
            run_epoch,
        )

    return archive_holds


def test_interrupted_poll_is_audited_but_excluded_from_diffs(spark, tmp_path, archive):
    archive(10, make_hold(1), make_hold(2))
    with stopped_at_write(2):
        archive(20, make_hold(2))
    archive(30, make_hold(1), make_hold(3, status="0"))
    audit_df = poll_audit(spark, str(tmp_path)).select(
        "run_epoch", "run_state", "delivered_rows"
    )
    assert_rows_equal(
        audit_df, [(10, "finished", 2), (20, "broken", 1), (30, "finished", 2)]
    )
    assert_rows_equal(
        poll_differences(spark, str(tmp_path)), [(30, 2, "left", 10, None, None)]
    )


def test_duplicate_run_epoch_is_rejected(archive):
    archive(10, make_hold(1))
    with pytest.raises(ValueError, match="new stamp"):
        archive(10, make_hold(2))
