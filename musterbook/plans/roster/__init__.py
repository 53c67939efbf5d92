"""The weekly leader roster: cleaning, change tracking and identity checks."""
