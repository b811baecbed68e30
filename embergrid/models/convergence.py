"""Iteration limits for model fitting."""

from collections.abc import Iterator

MAX_ITERATIONS = 500


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def passes(max_iterations: int, model_name: str) -> Iterator[int]:
    """Yield iteration indices, raising ``NotConvergedError`` if the caller exhausts them."""
    yield from range(max_iterations)
    raise NotConvergedError(
        f"{model_name} did not converge in {max_iterations} passes over the points"
    )
