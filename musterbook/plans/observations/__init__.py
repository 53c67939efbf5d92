"""Maintenance and profiling of the questionnaire response store."""
