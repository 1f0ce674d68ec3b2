"""Models trained on transactions: fraud, anomalies, segmentation, inactivity and volume."""
