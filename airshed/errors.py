"""Exceptions for job failures that an operator can act on."""


class AirshedError(Exception):
    """Base class for all airshed errors."""


class EmptyStoreError(AirshedError):
    """Raised when the feature store has no usable rows for a job."""


class ModelUnavailableError(AirshedError):
    """Raised when the registry has no usable Production model."""


class ConcurrentWriteError(AirshedError):
    """Raised when another job modifies a table while this job is writing to it."""
