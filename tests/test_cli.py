"""The command line finds jobs by name among the plans."""

import pytest

from subledger.__main__ import find_job
from subledger.plans import billing, reports


def test_finds_jobs_by_name():
    assert find_job("monthly_charges") is billing.monthly_charges
    assert find_job("subscribers_by_name") is reports.subscribers_by_name


def test_unknown_or_private_names_are_refused():
    for name in ("no_such_job", "_publish_run", "open_snapshot"):
        with pytest.raises(SystemExit):
            find_job(name)
