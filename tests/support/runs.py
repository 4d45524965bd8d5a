"""End-to-end job runs shared across tests."""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pytest

from tests.support.compare import run_job_sql

SAMPLE, AWKWARD = "sample", "awkward"


@dataclass(frozen=True)
class JobRun:
    """The result of running a job on one study with default parameters."""

    job: str
    data_dir: str
    out_dir: str
    result: pa.Table

    @property
    def frame(self) -> pd.DataFrame:
        return self.result.to_pandas()

    def sql(self, job_name: str) -> pd.DataFrame:
        """Run another job's reference SQL on the same study."""
        return run_job_sql(job_name, self.data_dir).to_pandas()


def parametrize_runs(*jobs: str, on: Sequence[str] = (SAMPLE, AWKWARD)):
    """Parametrize the ``run`` fixture with every combination of job and study."""
    cases = [
        pytest.param((job, study), id=f"{job}-{study}") for job in jobs for study in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)
