"""Data validation errors that abort a load."""

from collections.abc import Sequence


class DataCheckError(ValueError):
    """The data failed validation; retrying with the same input will not help.

    `status` identifies the check type in the load log, and `problems` is the number of violations.
    """

    status = "failed_check"

    def __init__(self, message: str, problems: int = 1):
        super().__init__(message)
        self.problems = problems


class MissingColumnsError(DataCheckError):
    """Required columns are missing from a table or from one or more files."""

    status = "missing_columns"

    def __init__(self, source: str, columns: Sequence[str], file_count: int = 1):
        super().__init__(
            f"{source} lacks required columns: {', '.join(columns)}", file_count
        )
        self.source = source
        self.columns = list(columns)


class KeyCheckError(DataCheckError):
    """A primary key is duplicated, or a foreign key has no matching parent row."""

    status = "broken_keys"


class UnreadableValuesError(DataCheckError):
    """A numeric or boolean value could not be parsed, and strict mode is enabled."""

    status = "unreadable_values"


class UnwritableValuesError(DataCheckError):
    """A value contains a line break, which the CSV dialect does not support."""
