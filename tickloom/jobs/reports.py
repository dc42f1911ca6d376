"""Structured job results for logs and schedulers."""

import json
import logging
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Report:
    """A job's name, metrics and failure reason, if any."""

    job: str
    figures: dict[str, object] = field(default_factory=dict)
    failure: str | None = None

    def __str__(self) -> str:
        return json.dumps(
            {"job": self.job, **self.figures, "failure": self.failure}, default=str
        )


def report(job: str, failure: str | None = None, **metrics: object) -> Report:
    """Build, log and return a job's `Report`."""
    job_report = Report(job, metrics, failure)
    logging.getLogger(__name__).log(
        logging.ERROR if failure else logging.INFO, "%s", job_report
    )
    return job_report
