"""Per-district regression, plus clustering, PCA and anomaly detection over the full dataset."""
