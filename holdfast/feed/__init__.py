"""Validation, merging and feature refresh for deliveries of new, corrected and voided statements."""
