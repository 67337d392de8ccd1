"""DataFrame operators: cleaning, splitting, encoding, ranking, metrics and reports."""
