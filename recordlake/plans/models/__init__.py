"""ML models for missing value imputation, segmentation and anomalous update detection."""
