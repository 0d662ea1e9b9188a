"""Run independent Spark actions concurrently to make use of idle cores."""

from __future__ import annotations

import contextvars
from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import Future, wait
from typing import Any

from pyspark import InheritableThread


def run_in_background(action: Callable[[], Any]) -> Future:
    """Start an action in a thread that inherits the caller's context and Spark job group."""
    future: Future = Future()

    def run() -> None:
        try:
            future.set_result(action())
        except BaseException as exc:
            future.set_exception(exc)

    InheritableThread(contextvars.copy_context().run, args=(run,)).start()
    return future


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run all actions concurrently and return their results. See :func:`gather_results`."""
    return gather_results([run_in_background(action) for action in actions])


def map_concurrently(
    action: Callable[[Any], Any], items: Sequence, max_workers: int
) -> list:
    """Apply ``action`` to each item concurrently and return the results in arbitrary order.

    No further items are started after a failure.
    """
    if max_workers < 1:
        raise ValueError(f"At least one action must run at a time, not {max_workers}")
    pending, results = deque(items), []

    def run_worker() -> None:
        try:
            while True:
                try:
                    item = pending.popleft()
                except IndexError:
                    return
                results.append(action(item))
        finally:
            pending.clear()

    run_concurrently(*[run_worker] * max_workers)
    return results


def gather_results(futures: list[Future]) -> list:
    """Return the futures' results. Any exception is raised only after all have finished."""
    wait(futures)
    return [future.result() for future in futures]
