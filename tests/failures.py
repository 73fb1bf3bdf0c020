"""Fault injection at the most critical points: immediately before and after a table commit."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from unittest.mock import patch

from lastleg.sources.tables import Table, Version


class InjectedFailure(Exception):
    """Simulates a node failure."""


@contextmanager
def failing_commits() -> Iterator[Counter]:
    """Make every commit fail twice: first before it is recorded, then just after. Yield the attempt counts."""
    original_commit = Table.commit
    attempts = Counter()

    def commit_with_failure(table: Table, base: Version, *args, **kwargs) -> Version:
        attempts[table.folder.path, base.number] += 1
        if attempts[table.folder.path, base.number] > 1:
            original_commit(table, base, *args, **kwargs)
        raise InjectedFailure

    with patch.object(Table, "commit", commit_with_failure):
        yield attempts


def retry_until_success(run: Callable[[], object], tries: int = 12) -> None:
    """Retry ``run`` on injected failures, for at most ``tries`` attempts and with no cleanup in between."""
    for _ in range(tries):
        with suppress(InjectedFailure):
            run()
            return
    raise AssertionError(f"no run got through in {tries} tries")
