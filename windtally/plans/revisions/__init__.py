"""Change detection and upserts for model input versions and model reruns."""
