"""Fault injection helpers that simulate a cluster failure at a chosen point in a job."""

from contextlib import contextmanager

import pytest


class Stopped(Exception):
    """Injected failure that interrupts a running job."""


@contextmanager
def stopping_at(owner, name: str, when=lambda *args, **kwargs: True):
    """Raise on the first ``owner.name`` call matching ``when`` and assert that the block fails."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(owner, name, inject_failure)
        yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)
