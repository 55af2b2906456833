"""Reconciliation checks between a job's input and output."""


class ReconciliationError(RuntimeError):
    """Raised when counts that must be equal differ."""


def require_equal_counts(**counts: int) -> None:
    """Raise ``ReconciliationError`` unless all of the named counts are equal."""
    if len(set(counts.values())) > 1:
        raise ReconciliationError(
            ", ".join(f"{name} = {n}" for name, n in counts.items())
        )
