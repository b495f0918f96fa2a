"""Snapshot file statistics against a brute-force pass in plain Python."""

import ast

import pytest

from aerolake.plans import jobs
from aerolake.sources.tables import read_table


def _readable(line: str):
    """The record when the line is one collector record without Python-only tokens, else None."""
    if "\\x" in line:
        return None
    try:
        rec = ast.literal_eval(line)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(rec, dict):
        return None
    stack = [rec]
    while stack:
        v = stack.pop()
        if v is None or isinstance(v, bool):
            return None
        if isinstance(v, dict):
            stack.extend(v.values())
        elif isinstance(v, (list, tuple)):
            stack.extend(v)
    return rec


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_snapshot_stats_match_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    files = {}
    for r in read_table(spark, folder, "snapshot_lines").collect():
        files.setdefault(r.file_name, []).append(r.line)
    want = {}
    for name, lines in files.items():
        empty = sum(1 for x in lines if len(x) == 0)
        recs = [_readable(x) for x in lines if len(x) > 0]
        flights = {str(r["aircraft_id"]).lower() for r in recs if r is not None and r.get("aircraft_id") is not None}
        want[name] = (len(lines), empty, sum(1 for r in recs if r is None), len(flights), len(lines) - len(set(lines)))
    got = {r.file_name: (r.lines, r.empty_lines, r.bad_lines, r.flights, r.repeated_lines)
           for r in jobs.snapshot_file_stats(spark, folder).collect()}
    assert got == want
