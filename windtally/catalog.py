"""Registry of the package's jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from windtally.plans.actuals import jobs as actuals
from windtally.plans.audit import jobs as audit
from windtally.plans.deliveries import jobs as deliveries
from windtally.plans.imports import jobs as imports
from windtally.plans.model_output import evaluation
from windtally.plans.model_output import jobs as model_output
from windtally.plans.prices import jobs as prices
from windtally.plans.profiles import jobs as profiles
from windtally.plans.profit import jobs as profit
from windtally.plans.revisions import input_jobs, rerun_jobs
from windtally.plans.risk import jobs as risk
from windtally.plans.setups import jobs as setups
from windtally.plans.weather import jobs as weather
from windtally.plans.workbooks import jobs as workbooks
from windtally.streaming import jobs as streaming

JOB_MODULES = (
    imports,
    setups,
    deliveries,
    profiles,
    weather,
    model_output,
    evaluation,
    audit,
    prices,
    profit,
    risk,
    workbooks,
    actuals,
    input_jobs,
    rerun_jobs,
    streaming,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark, data_dir`` first, by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
