"""Options built for Spark's Kafka source (no broker is started in tests)."""

import json

from blockframe.sources.kafka import range_options, starting_offsets


def test_range_options():
    opts = range_options("tx", 0, 0, 1)
    assert json.loads(opts["assign"]) == {"tx": [0]}
    assert json.loads(opts["startingOffsets"]) == {"tx": {"0": 0}}
    assert json.loads(opts["endingOffsets"]) == {"tx": {"0": 1}}
    whole = range_options("tx", 3, None, None)
    assert json.loads(whole["startingOffsets"]) == {"tx": {"3": -2}}
    assert json.loads(whole["endingOffsets"]) == {"tx": {"3": -1}}


def test_starting_offsets_from_saved_rows():
    saved = [("tx", 0, 55), ("tx", 7, 17), ("block", 0, 2)]
    opts = starting_offsets(saved, "tx", [0, 1, 2])
    assert json.loads(opts["assign"]) == {"tx": [0, 1, 2]}
    assert json.loads(opts["startingOffsets"]) == {"tx": {"0": 55, "1": -2, "2": -2}}
