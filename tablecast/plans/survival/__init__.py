"""Passenger survival classifiers, with hyperparameter tuning and evaluation reports."""
