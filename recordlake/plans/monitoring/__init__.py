"""Load monitoring: volume, latency, drift and changes per load."""
