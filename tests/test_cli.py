"""Job resolution of the command-line runner."""

import pytest

from kervan.__main__ import resolve
from kervan.plans import replication


def test_resolve_names_a_plan_function():
    assert resolve("replication.replica_reconciliation") is replication.replica_reconciliation


@pytest.mark.parametrize("name", ["replica_reconciliation", "replication._with_snapshot_flag", "replication.nope"])
def test_resolve_rejects_other_names(name):
    with pytest.raises(ValueError):
        resolve(name)
