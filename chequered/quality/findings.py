"""Job-level data quality issues and warnings."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chequered.sources.tables import create_small_df

log = logging.getLogger(__name__)

ISSUE = "issue"
WARNING = "warning"


class Finding(NamedTuple):
    stage: str
    severity: str
    rule: str
    detail: str


class Findings:
    """Collects findings by stage. An issue fails its stage, but no finding aborts the job."""

    def __init__(self, stages: Sequence[str]) -> None:
        self._stages = stages
        self.raised: list[Finding] = []

    def add(self, stage: str, severity: str, rule: str, detail: str) -> None:
        log.warning("%s: %s %s: %s", stage, severity, rule, detail)
        self.raised.append(Finding(stage, severity, rule, detail))

    def issue(self, stage: str, rule: str, detail: str) -> None:
        self.add(stage, ISSUE, rule, detail)

    def warn(self, stage: str, rule: str, detail: str) -> None:
        self.add(stage, WARNING, rule, detail)

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark, self.raised, dict.fromkeys(Finding._fields, "STRING")
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return issue and warning counts and pass status per stage, even if it has no findings."""
        rows = []
        for stage in self._stages:
            severities = [
                finding.severity for finding in self.raised if finding.stage == stage
            ]
            issue_count = severities.count(ISSUE)
            rows.append(
                (stage, issue_count, severities.count(WARNING), issue_count == 0)
            )
        schema = {
            "stage": "STRING",
            "issues": "BIGINT",
            "warnings": "BIGINT",
            "passed": "BOOLEAN",
        }
        return create_small_df(spark, rows, schema)
