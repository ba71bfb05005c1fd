"""Registry of the library's jobs by name, for schedulers and the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import streaming
from tillhouse.plans import (
    api,
    history,
    lake,
    layout,
    quality,
    retail,
    sales,
    staff,
    warehouse,
)

Job = Callable[..., DataFrame]

# Packages that define jobs, in pipeline order.
AREAS = (
    lake,
    api,
    warehouse,
    streaming,
    history,
    quality,
    layout,
    retail,
    sales,
    staff,
)

JOBS: dict[str, Job] = {job.__name__: job for area in AREAS for job in area.JOBS}
