"""Models trained on hourly Gold data to refine the static anomaly rules."""
