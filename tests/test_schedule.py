"""Tests for schedule catch-up and the anomaly case log."""

import pytest

from tallyshelf.jobs import case_log
from tests.building import (
    OrderLine,
    Stopped,
    day,
    rows_of,
    fail_on_call,
    write_store,
)


def test_case_log_tracks_state_transitions_and_is_idempotent(
    spark, tmp_path, output_dir
):
    def make_lines_with_outlier(product_id, day_offset):
        return [
            OrderLine(
                100 * product_id + i, product_id, 1 if i else 17, at=day(day_offset)
            )
            for i in range(16)
        ]

    lines = [
        *make_lines_with_outlier(1, 0),
        *make_lines_with_outlier(2, 1),
        *make_lines_with_outlier(3, 1),
        *make_lines_with_outlier(4, 2),
        *[OrderLine(9, 3, 17, at=day(2))] * 9,
    ]
    data_dir = write_store(tmp_path / "data", lines)

    def run_through_day(end_day):
        output = case_log.run(
            spark,
            data_dir,
            output_dir,
            day(1).date(),
            day(end_day).date(),
            2,
            days_per_step=2,
        )
        return rows_of(
            output["cases"], "product_id", "runs_flagged", "last_z_score", "state"
        )

    with fail_on_call(case_log, "add_nights", 2), pytest.raises(Stopped):
        run_through_day(3)
    assert run_through_day(2) == [
        (1, 2, 3.75, "open"),
        (2, 1, 3.75, "new"),
        (3, 1, 3.75, "new"),
    ]
    expected = [
        (1, 2, 3.75, "aged_out"),
        (2, 2, 3.75, "open"),
        (3, 1, 3.75, "cleared"),
        (4, 1, 3.75, "new"),
    ]
    assert run_through_day(3) == run_through_day(3) == expected
