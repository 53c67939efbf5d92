"""The scheduled load job, its validation checks and its run history."""
