"""Training data preparation: feature engineering, imputation, class balancing and splitting."""
