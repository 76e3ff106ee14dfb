"""Models trained on the readings: usage, faults, device types and load shapes."""
