"""Registry of jobs by name. A job takes a session and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyloom.finance import jobs as finance
from tallyloom.finance.loads import load_csv, load_ledger_exports, load_statement_csv
from tallyloom.governance import jobs as governance
from tallyloom.hiring import jobs as hiring
from tallyloom.models import jobs as models
from tallyloom.plans import jobs as plans
from tallyloom.receivables import jobs as receivables
from tallyloom.sales import jobs as sales
from tallyloom.scorecard import jobs as scorecard
from tallyloom.services import jobs as services
from tallyloom.streaming import jobs as streaming

_MODULES = (
    plans,
    finance,
    receivables,
    scorecard,
    sales,
    services,
    hiring,
    streaming,
    models,
    governance,
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


_LOAD_JOBS = (load_ledger_exports, load_statement_csv, load_csv)

JOBS = discover_jobs(*_MODULES) | {job.__name__: job for job in _LOAD_JOBS}
