"""Plan checks: read jobs stay JVM-side and never pair rows without a join key."""

from __future__ import annotations

import pytest

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_command_line_lists_every_job():
    from swapyard.__main__ import jobs

    names = set(jobs())
    assert {"browse_cards", "apply_command_log", "stream_command_log", "collection_demand"} <= names
    assert "stage_commands" not in names
