"""Exceptions raised for data, storage and configuration problems."""


class MeterhouseError(RuntimeError):
    """Base class for errors an operator can act on. The CLI logs them and exits with status 1."""


class SettingError(MeterhouseError):
    """A required setting is missing from the session."""


class SchemaMappingError(MeterhouseError, ValueError):
    """A file's columns cannot be mapped to the raw schema."""


class QualityError(MeterhouseError, ValueError):
    """A file failed the data quality check named by ``check``."""

    def __init__(self, check: str, detail: str):
        super().__init__(f"{check}: {detail}")
        self.check = check


class MissingMonthsError(MeterhouseError, LookupError):
    """Required months are missing or incomplete in the upstream layer."""


class MissingTablesError(MeterhouseError, LookupError):
    """An input table was never written, or its files are missing."""


class MixedWritersError(MeterhouseError):
    """A streaming job and a batch job target the same table."""


class LoadError(MeterhouseError):
    """A table's contents do not match the rows loaded into it."""
