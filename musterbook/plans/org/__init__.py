"""Org sheet processing: unique names, supervisor hierarchies and account-to-employee links."""
