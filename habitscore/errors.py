"""Errors that stop a job before it can produce incorrect results."""


class SchemaError(ValueError):
    """A table does not match its declared schema."""


class SavedStateError(RuntimeError):
    """A saved model, scaler, table or checkpoint is missing or cannot be used."""


class NoExamplesError(ValueError):
    """The selected visits yield no examples to fit a model on."""
