"""Exceptions raised when a job receives invalid data or arguments."""


class JobError(Exception):
    """Base class for errors caused by a job's input data or arguments."""


class AuditError(JobError):
    """Raised when a strict audit finds violations. The violations are still written."""


class IntegrityError(JobError):
    """Raised when a change would violate table constraints. Nothing is published."""


class OrderRejectedError(JobError):
    """Raised with the rejection reason when an order cannot be placed. No data is modified."""
