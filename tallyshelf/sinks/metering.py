"""Figures that are taken from rows while they are written, and so cost no job of their own."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count


class ObservedRows:
    """Write `rows`; then read their `count` and any other measures by name. Retried tasks are not counted twice."""

    def __init__(self, rows: DataFrame, **measures: Column) -> None:
        self._observation = Observation()
        named = [
            measure.alias(name)
            for name, measure in {"count": count("*"), **measures}.items()
        ]
        self.rows = rows.observe(self._observation, *named)

    def __getitem__(self, name: str) -> Any:
        return self._observation.get[name]
