"""Exceptions raised for expected job failures."""


class BoardcastError(Exception):
    """Base class for input or configuration errors that the user can fix."""


class SourceError(BoardcastError):
    """A table is missing, or one of its columns is missing or has the wrong type."""


class InsufficientDataError(BoardcastError):
    """The source tables have too little data to export or to train on."""


class ModelNotFoundError(BoardcastError):
    """A saved model or one of its artifacts is missing from the expected path."""
