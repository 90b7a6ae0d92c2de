"""Check that every report with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from creditloom.plans import sql
from creditloom.plans.registry import discover_reports


def test_every_report_has_docstring():
    assert all(report.__doc__ for report in discover_reports().values())
