"""Skew-resistant DataFrame operators that return exact results and keep partitions balanced."""
