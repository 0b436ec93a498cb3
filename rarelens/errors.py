"""Exceptions raised when a job cannot produce a result."""


class UnusableInput(Exception):
    """The input is readable, but the requested result is undefined for it."""


class ClassBalanceError(UnusableInput):
    """The class counts do not allow the requested rebalancing or fit."""


class ConvergenceError(UnusableInput):
    """A fit did not converge to a unique finite optimum."""


class InvalidModelError(UnusableInput):
    """A saved model is missing, or its terms do not match the features."""


class PassLimitError(RuntimeError):
    """A search hit its pass limit. Not an ``UnusableInput``, since a result may still exist."""
