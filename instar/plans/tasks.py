"""Sequential task runner that checkpoints task states so that a restart reruns only unfinished tasks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from instar.runtime.files import VersionedJsonStore

log = logging.getLogger(__name__)


class QualityGateFailure(Exception):
    """Raised when a blocking data quality check fails. Indicates bad data rather than a fault in the job."""


@dataclass(frozen=True)
class RunReport:
    """State of each task: 'succeeded', 'failed', 'stopped', 'blocked', or 'running' if the process crashed."""

    states: dict[str, str]
    problem: str | None = None

    @property
    def succeeded(self) -> bool:
        return all(state == "succeeded" for state in self.states.values())


def run_tasks(
    spark: SparkSession,
    checkpoint_location: str,
    tasks: dict[str, Callable[[], object]],
    stop_before: str | None = None,
) -> RunReport:
    """Run tasks in order, skipping those checkpointed as succeeded and stopping at the first failure.

    A quality gate failure is recorded and returned in the report; any other error is recorded and re-raised.
    `stop_before` stops the run before the named task, for example to inspect silver before building gold.
    """
    state_store = VersionedJsonStore(spark, checkpoint_location)
    previous_states = (state_store.latest() or {}).get("states", {})
    states = {
        name: "succeeded" if previous_states.get(name) == "succeeded" else "blocked"
        for name in tasks
    }

    def record_state(
        name: str, state: str, error_message: str | None = None
    ) -> RunReport:
        states[name] = state
        state_store.add({"states": dict(states), "problem": error_message})
        log.log(
            logging.ERROR if error_message else logging.INFO,
            "task %s %s %s",
            name,
            state,
            error_message or "",
        )
        return RunReport(dict(states), error_message)

    for name, task in tasks.items():
        if states[name] == "succeeded":
            continue
        if name == stop_before:
            return record_state(name, "stopped")
        record_state(name, "running")
        try:
            task()
        except QualityGateFailure as failure:
            return record_state(name, "failed", str(failure))
        except Exception as error:
            record_state(name, "failed", repr(error))
            raise
        record_state(name, "succeeded")
    return RunReport(states)
