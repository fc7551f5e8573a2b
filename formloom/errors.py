"""Exceptions that callers can handle separately from Spark errors."""


class InvalidInputError(ValueError):
    """Raised in strict mode instead of quarantining a delivery, tenant, field or answer."""


class ForeignKeyViolationError(ValueError):
    """Raised when foreign key violations prevent tables from being published."""


class CommitConflict(RuntimeError):
    """Raised when a concurrent writer modified a namespace after this writer read it."""


class RunStopped(RuntimeError):
    """Raised when a run is stopped on request. Rerun it to complete the remaining work."""
