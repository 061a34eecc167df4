"""Run one job: ``python -m tidings <job> <root> [out_dir]``.

The job's rows are shown; ``quality_gate`` exits with status 1 when a check
failed (after its report is written)."""

from __future__ import annotations

import sys

from tidings.config import build_session
from tidings.operators.quality import QualityGateError
from tidings.plans import (
    activity,
    automation,
    bursts,
    calendar,
    coordination,
    etl,
    event_context,
    graph,
    labels,
    layout,
    lines,
    merges,
    models,
    publish,
    quality,
    restore,
    search,
    similarity,
    sketches,
    social,
    summaries,
    timeline,
    users,
    vectors,
    weekly,
    words,
)

_MODULES = [
    activity, automation, bursts, calendar, coordination, etl, event_context, graph, labels, layout, lines, merges, models, publish, quality, restore,
    search, similarity, sketches, social, summaries, timeline, users, vectors, weekly, words,
]


def _find(name: str):
    for module in _MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    name, root = argv[0], argv[1]
    spark = build_session(app_name=f"tidings-{name}")
    job = _find(name)
    kwargs = {"out_dir": argv[2]} if len(argv) > 2 else {}
    try:
        job(spark, root, **kwargs).show(100, truncate=False)
    except QualityGateError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
