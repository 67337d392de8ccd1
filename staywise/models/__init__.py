"""Model families, cross-validated hyperparameter search, and saved model releases."""
