"""Classifiers, ensembles, and scoring with saved forest models."""
