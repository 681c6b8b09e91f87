"""The button, counter and alert jobs side by side on a topic that keeps growing."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from clickweave.model import DEFAULT_TOPIC
from clickweave.streaming.alerts import DEFAULT_DELAY, alert_sinks
from clickweave.streaming.counters import counter_sink
from clickweave.streaming.ingest import button_sinks, start_topic_job


class LiveJobs:
    """Long-running jobs that wait for records, end only when told to, and resume.

    ``records`` gives the topic as a stream (see streaming.sources.topic_stream: files
    or a Kafka subscription); ``trigger`` holds the arguments of DataStreamWriter.trigger.
    The jobs share one query, which decodes each record once. All outputs and checkpoints lie below ``work``: jobs started
    there again go on where the last ones stopped.
    """

    def __init__(self, records: Callable[[], DataFrame], work: str, trigger: dict | None = None,
                 topic: str = DEFAULT_TOPIC, delay: str = DEFAULT_DELAY):
        self.records, self.work, self.topic, self.delay = records, work, topic, delay
        self.trigger = trigger or {"processingTime": "10 seconds"}
        self.queries: dict = {}

    def start(self) -> LiveJobs:
        sinks = button_sinks(self.work) | {"series": counter_sink(self.work)} | alert_sinks(self.work, self.delay)
        writers = {"clicks": start_topic_job(self.records(), self.work, sinks, self.topic)}
        self.queries = {name: writer.queryName(name).trigger(**self.trigger).start() for name, writer in writers.items()}
        return self

    def catch_up(self) -> None:
        """Waits until every job has taken up all records that are there now."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def run_until(self, told: threading.Event, look_every: float = 1.0) -> None:
        """Runs until ``told`` is set. If one job fails, all stop and its error is raised."""
        self.start()
        try:
            while not told.wait(look_every):
                for query in self.queries.values():
                    if not query.isActive:
                        raise query.exception() or RuntimeError(f"{query.name} ended by itself")
        finally:
            self.stop()


def output_summary(outputs: dict[str, DataFrame], time: dict[str, str]) -> DataFrame:
    """output, n_rows and max_ts_ms, its largest event time, of each output; ``time`` names the columns."""
    rows = [df.agg(F.lit(name).alias("output"), F.count("*").alias("n_rows"), F.max(time[name]).alias("max_ts_ms"))
            for name, df in outputs.items()]
    first, *others = rows
    for other in others:
        first = first.unionAll(other)
    return first
