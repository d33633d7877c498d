"""Error reporting and completion tracking for load steps."""

import hashlib
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from coverbook.sources.folders import create_marker, find_paths
from coverbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a load fails at ``step``. Tables written by earlier steps remain readable."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"Step '{step}' failed: {cause}")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start of the step and wrap any exception it raises in a `StepFailed`."""
    log.info("Step '%s' started", name)
    try:
        yield
    except Exception as error:
        raise StepFailed(name, error) from error


@contextmanager
def counted(
    rows: DataFrame, table: str, condition: str = "true"
) -> Iterator[DataFrame]:
    """Yield ``rows`` for a single full-table write, then log how many matched ``condition``."""
    observation = Observation()
    yield rows.observe(observation, expr(f"count_if({condition}) AS rows"))
    log.info("%s holds %d rows", table, observation.get["rows"])


@dataclass(frozen=True)
class CompletionMarker:
    """A record that a step processed ``source`` and left ``tables`` at their current versions.

    The marker is an empty file named with a hash of that state, so any later write to one of the
    tables invalidates it.
    """

    warehouse: Warehouse
    step: str
    tables: Sequence[str]
    source: str = ""

    def exists(self) -> bool:
        """Return whether the step has completed for the current source and table versions."""
        return bool(find_paths(self.warehouse.spark, self._location()))

    def issue(self) -> None:
        """Write the marker for the current source and table versions."""
        create_marker(self.warehouse.spark, self._location())

    def _location(self) -> str:
        versions = [self.warehouse.folder(table).version() for table in self.tables]
        digest = hashlib.sha256(f"{self.source} {versions}".encode()).hexdigest()
        return f"{self.warehouse.location}/_receipts/{self.step}-{digest}"
