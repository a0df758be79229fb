"""Every runnable job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs import approximate, assessments, cleaning, epidemic, inventory, models, pipelines, planning, streams

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module) -> dict[str, Job]:
    return {
        name: fn
        for name, fn in vars(module).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
    }


def all_jobs() -> dict[str, Job]:
    """Job name -> job, named ``<family>.<job>`` (for example ``inventory.top_demand``)."""
    jobs: dict[str, Job] = {}
    for family, module in (
        ("epidemic", epidemic),
        ("inventory", inventory),
        ("planning", planning),
        ("cleaning", cleaning),
        ("assessments", assessments),
        ("approximate", approximate),
        ("models", models),
        ("pipelines", pipelines),
        ("streams", streams),
    ):
        for name, fn in _public_jobs(module).items():
            jobs[f"{family}.{name}"] = fn
    return jobs
