"""Generic DataFrame operators that are independent of telemetry and robust to key skew."""
