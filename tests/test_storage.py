"""Test table storage, including table state after an interrupted write."""

import pytest
from busbar.storage import tables
from busbar.storage.tables import TableSpec
from tests.support import timestamp_at_hour, values

TABLE_SPEC = TableSpec(
    "test", "readings", {"timestamp": "timestamp_ntz", "value": "int"}, ("timestamp",)
)
JANUARY = timestamp_at_hour(0)
FEBRUARY = timestamp_at_hour(31 * 24)
MARCH = timestamp_at_hour(60 * 24)


class SimulatedInterruption(Exception):
    pass


def raise_interruption(*_):
    raise SimulatedInterruption


def test_missing_table_error_names_job_to_run(warehouse):
    with pytest.raises(FileNotFoundError, match="run the test job first"):
        warehouse.rewritable(TABLE_SPEC).read_existing()
