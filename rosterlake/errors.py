"""Exceptions raised by rosterlake jobs."""


class RosterlakeError(RuntimeError):
    """Base class for this package's exceptions."""


class IngestionError(RosterlakeError):
    """Delivered data can't be loaded."""


class MissingTableError(RosterlakeError):
    """A table was read before any data was published to it."""


class DuplicateKeyError(RosterlakeError):
    """A source that requires unique keys contains a duplicate."""


class TransformError(RosterlakeError):
    """The marts can't be built or failed validation before publishing."""


class QualityGateError(RosterlakeError):
    """A quality check with severity ``error`` failed."""
