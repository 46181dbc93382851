"""Custom exceptions raised by jobs."""


class ChartlensError(RuntimeError):
    """Base class for input and configuration errors that users can fix from the message alone."""


class InvalidInputError(ChartlensError):
    """An input was rejected because it would corrupt the stored tables."""


class MissingInputError(ChartlensError):
    """A required input is missing or empty, so continuing would publish a misleading result."""


class SharedFolderError(ChartlensError):
    """The session runs on a cluster but has no shared directory configured that all executors can access."""
