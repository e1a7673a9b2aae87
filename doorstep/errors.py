"""Exceptions that abort a job before it writes any output."""


class DoorstepError(Exception):
    """A job cannot run with the given input or settings."""


class MissingTableError(DoorstepError):
    """An input table or the output of an upstream stage does not exist."""


class MissingColumnError(DoorstepError):
    """A table is missing a required column."""
