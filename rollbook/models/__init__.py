"""Predictive models. Each is trained only on data available before prediction time and evaluated on held-out data.

Predictions are written to a table in ``target``. Evaluation metrics are logged and saved in that table's metadata.
"""
