"""Test data and reference implementations used to validate the library."""
