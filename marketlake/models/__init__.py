"""Models for price direction, volume, topic effects, sentiment labels and ticker clusters."""
