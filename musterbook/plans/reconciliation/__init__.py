"""Reconcile the reports of two processes before one replaces the other."""
