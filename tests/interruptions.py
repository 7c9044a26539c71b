"""Fault injection for simulating a job crash at a given step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, step: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Fail the first `owner.step` call whose arguments satisfy `when`; assert the block raises."""
    original = getattr(owner, step)

    def maybe_fail(*args, **kwargs):
        if when is None or when(*args):
            raise RuntimeError(_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, step, maybe_fail)
        yield
