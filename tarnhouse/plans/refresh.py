"""End-to-end pipeline: ingest, promote and crawl."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from tarnhouse.catalog.crawler import crawl
from tarnhouse.catalog.tables import OnDrift
from tarnhouse.lake import Lake
from tarnhouse.plans.ingest import Source, validate_unique_sources
from tarnhouse.plans.promote import STANDARD_PROMOTIONS, Promotion, promote
from tarnhouse.session import run_concurrently
from tarnhouse.storage import folders


def refresh(
    lake: Lake,
    sources: Sequence[Source],
    promotions: Mapping[str, Promotion] = STANDARD_PROMOTIONS,
    run_id: str | None = None,
    on_drift: OnDrift = "keep",
) -> DataFrame:
    """Ingest the sources, rebuild and register the gold datasets, and return the crawl report.

    An interrupted run is safe to retry: every step is idempotent, and partial output is never visible
    to readers. Reusing a `run_id` skips the steps that have already completed.
    """
    validate_unique_sources(sources)
    ingest_steps = {source.name: partial(source.land, lake) for source in sources}
    promote_steps = {
        name: partial(promote, lake, name, promotion)
        for name, promotion in promotions.items()
    }
    for stage, steps in (("ingest", ingest_steps), ("promote", promote_steps)):
        checkpoint_dir = (
            run_id
            and f"{lake.silver.rstrip('/')}/_runs/run-{quote(run_id, safe='')}/{stage}"
        )
        run_concurrently(
            lake.spark,
            (
                _get_pending_steps(lake, checkpoint_dir, steps)
                if checkpoint_dir
                else steps
            ),
        )
    return crawl(lake.spark, lake.gold, lake.database, on_drift)


def _get_pending_steps(
    lake: Lake, checkpoint_dir: str, steps: Mapping[str, Callable]
) -> dict[str, Callable]:
    """Return the steps with no completion marker in `checkpoint_dir`, each wrapped to write one on success."""

    def run_and_mark_complete(name: str) -> None:
        steps[name]()
        folders.mark(lake.spark, f"{checkpoint_dir}/{name}")

    completed_steps = folders.list_children(lake.spark, checkpoint_dir)
    return {
        name: partial(run_and_mark_complete, name)
        for name in steps
        if name not in completed_steps
    }
