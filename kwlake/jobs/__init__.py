"""Jobs over a folder of tables: each is ``job(spark, base_dir) -> DataFrame``.

Every job first applies the settings the library relies on (UTC session
time zone, adaptive execution with skew handling, JSON partial results), so
it computes the same result whatever session it is given.
"""

from __future__ import annotations

import functools

from kwlake.session import apply_job_conf


def job(fn):
    """Mark a function of ``(spark, base_dir, ...)`` as a job: apply the job settings first."""

    @functools.wraps(fn)
    def run(spark, base_dir, *args, **kwargs):
        apply_job_conf(spark)
        return fn(spark, base_dir, *args, **kwargs)

    return run
