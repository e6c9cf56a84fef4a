"""Every job with a reference statement returns the same rows as the statement."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import batch, jobs, reference_sql
from tests.oracle import compare

NAMES = sorted(reference_sql.all_statements())


def _job(name):
    return getattr(batch, name, None) or getattr(jobs, name)


def _tables(data_root, scale):
    # The odd tables sit next to the scale folders: nulls, repeated rows, repeated keys.
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, scratch, name, scale):
    tables = _tables(data_root, scale)
    got, want, diff = compare(_job(name)(spark, tables), reference_sql.statement(name), tables,
                              scratch)
    assert not diff, diff
    assert got == want
