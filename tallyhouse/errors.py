"""Custom exceptions raised by tallyhouse."""


class TallyhouseError(Exception):
    """Base class for all tallyhouse exceptions."""


class SpecError(TallyhouseError, ValueError):
    """A mapping spec or job option is invalid. Raised before any data is read."""


class LoadError(TallyhouseError):
    """The data cannot be loaded as specified. The warehouse is left unchanged."""


class IntegrityError(LoadError):
    """New rows would violate a primary or foreign key constraint."""


class ConcurrentWriteError(LoadError):
    """Another job committed to the warehouse while this one was running."""
