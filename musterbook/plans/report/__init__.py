"""Build, restate and drill down into the weekly compliance report."""
