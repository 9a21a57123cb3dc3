"""Test that operators that shuffle return the same results after losing shuffle files, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.session import stage
from tests.helpers import rows
from tests.llm.corpora import numbered_documents, words

ORIGINALS = [" ".join(words(seed, 200)) for seed in range(40)]


@contextmanager
def simulate_shuffle_loss(spark):
    """Make the scheduler unregister all shuffle output once per job, and yield the set of affected job IDs."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    affected_jobs = set()
    stop_event = threading.Event()

    def inject_failures():
        while not stop_event.wait(0.02):
            if (
                new_jobs := set(spark.sparkContext.statusTracker().getActiveJobsIds())
                - affected_jobs
            ):
                context.dagScheduler().workerRemoved(
                    "worker", host, "Lost for the test."
                )
                affected_jobs.update(new_jobs)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    ("operator", "ending", "staying"),
    [
        (drop_exact_duplicates, "", range(40, 80)),
        (drop_near_duplicates, " more", range(40)),
        (dedup_lines, " more", range(40)),
    ],
)
def test_deduplication_recovers_from_shuffle_loss(spark, operator, ending, staying):
    docs = stage(
        numbered_documents(
            spark, ORIGINALS + [text + ending for text in ORIGINALS]
        ).repartition(4)
    )
    with simulate_shuffle_loss(spark) as affected_jobs:
        actual = rows(operator(docs).where("text != ''").select("doc_id", "text"))
    assert len(affected_jobs) > 3
    assert actual == list(zip(staying, ORIGINALS))
