"""Visitor forecasting: input validation, feature tables, regressors and the submission file."""
