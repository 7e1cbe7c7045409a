"""User-facing exceptions raised by jobs."""


class JobError(RuntimeError):
    """Base class for fatal job errors with a user-facing message."""


class MissingInputError(JobError):
    """Raised when a required table does not exist."""


class NoDataError(JobError):
    """Raised when a stage produces no rows for downstream stages to process."""


class NotFoundError(JobError):
    """Raised when no operator matches the requested tax ID."""


class ReconciliationError(JobError):
    """Raised when row counts or amounts do not reconcile between two stages."""
