"""Continuous versions of the ingest and prediction-store jobs, with restartable progress."""
