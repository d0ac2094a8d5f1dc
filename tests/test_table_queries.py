"""Ingestion, message, log and notice jobs against reference SQL on DuckDB."""

import subprocess
import sys

import pytest

from kwlake.jobs import ingest


def test_facts_are_printed_on_the_console(data_root):
    # Spark's JVM prints to the output that it was started with: a process of its own shows it.
    script = f"""
from kwlake.jobs.ingest import print_first_facts
from kwlake.session import build_session
print("returned", print_first_facts(build_session("local[2]"), "{data_root}/sf0.001").first().CK)
"""
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True).stdout
    printed, key = out.split("returned ")
    assert key.strip() in printed
