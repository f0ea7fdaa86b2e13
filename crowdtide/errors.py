"""Exceptions raised for invalid job inputs."""


class CrowdtideError(Exception):
    """Base class for errors that the caller can fix."""


class EmptyInputError(CrowdtideError):
    """Raised when a job has no input data."""


class ModelError(CrowdtideError):
    """Raised when a model is unknown, incomplete or cannot be loaded."""


class AlignmentError(CrowdtideError):
    """Raised when tables that must cover the same timestamps are misaligned."""
