"""Generic DataFrame transformations with no roster or report logic.

All are designed for skewed inputs, where a single key may account for a large share of the rows.
"""
