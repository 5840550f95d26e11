"""Models trained on measurements and signalling events."""
