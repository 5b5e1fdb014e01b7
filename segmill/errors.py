"""Custom exceptions and warnings raised by segmill jobs."""


class SegmentationError(Exception):
    """Base class for all errors raised by this package."""


class SettingsError(SegmentationError, ValueError):
    """A setting is unknown, out of range, or incompatible with the data."""


class NotFittedError(SegmentationError):
    """A required preprocessor or model has not been fitted and saved."""


class DataError(SegmentationError):
    """The input data is invalid."""


class SourceNotFoundError(DataError):
    """The input path does not exist."""


class EmptyTableError(DataError):
    """The input has no rows."""


class MissingColumnsError(DataError):
    """The input is missing a required column."""


class ColumnTypeError(DataError):
    """A column has a string type where a numeric type is expected, or vice versa."""


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before converging."""
