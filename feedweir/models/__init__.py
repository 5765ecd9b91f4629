"""Models fitted on fetch history: failure prediction, latency estimation and anomaly detection."""
