"""Weekly compliance reporting, org-hierarchy preparation and table reconciliation on Spark."""

__version__ = "0.1.0"
