"""User-facing exceptions for invalid settings and inputs."""


class SettingsError(ValueError):
    """Raised when a setting is out of range, unknown, or required but missing."""


class InputError(ValueError):
    """Raised when an input is missing required data, such as a column, a model or rows."""
