"""Predictive models trained on the tables using MLlib or aggregations.

Each job trains on data before a cutoff and scores the data after it. The output includes
actual values alongside the predictions so that the model can be evaluated.
"""
