"""Preprocessing estimators and persistable transformers for use in a Spark ML ``Pipeline``."""
