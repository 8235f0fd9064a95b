from __future__ import annotations

from threading import Event

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.llm.tasks import materialize


def test_concurrent_materialize_restores_spark_conf(spark, monkeypatch):
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def blocking_materialize(df):
        is_first = not first_started.is_set()
        (first_started if is_first else second_started).set()
        assert (second_started if is_first else first_finished).wait(30)

    def run_first():
        materialize(spark.range(1))
        first_finished.set()

    def run_second():
        first_started.wait(30)
        materialize(spark.range(1))

    monkeypatch.setattr(scratch, "materialize", blocking_materialize)
    original_conf = spark.conf.getAll
    run_concurrently(spark, run_first, run_second)
    assert spark.conf.getAll == original_conf
