"""Exceptions raised by pantrylake jobs."""


class PantryError(Exception):
    """Base class for all pantrylake exceptions."""


class InputError(PantryError):
    """An input is missing, lacks a column or contains a malformed record."""


class MissingTableError(PantryError):
    """A stored table was never written, or its last write did not finish."""


class UnmanagedDirectoryError(PantryError):
    """A table cannot be written because its directory contains files not managed by this library."""


class TableNameConflictError(PantryError):
    """A table cannot be registered in the catalog because an unrelated table or view has the same name."""


class InconsistentStoreError(PantryError):
    """The store contains tables from different builds."""


class PhaseError(PantryError):
    """A rebuild phase failed. `phase` holds its name, and the original exception is chained."""

    def __init__(self, phase: str, cause: Exception):
        super().__init__(f"the {phase} phase failed: {cause}")
        self.phase = phase
