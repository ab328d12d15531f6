"""Training and validating classifiers."""
