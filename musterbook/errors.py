"""The failures that a job raises on purpose, for a scheduler to alert on."""


class MusterbookError(Exception):
    """Base class of every error that this package raises."""


class SetupError(MusterbookError):
    """The session or the arguments do not allow the job to run."""


class MissingColumnError(MusterbookError):
    """An input lacks a column that the job needs."""


class UnreadableInputError(MusterbookError):
    """A file that the job cannot do without is damaged."""


class RunAbortedError(MusterbookError):
    """A check has stopped some unit's run. All other units were finished first."""


class PublishError(MusterbookError):
    """A table does not hold what was just sent to it."""


class CommitConflictError(PublishError):
    """Another writer has committed the same version first."""
