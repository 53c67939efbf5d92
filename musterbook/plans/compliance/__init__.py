"""Leader and unit compliance with weekly requirements."""
