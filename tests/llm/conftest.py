"""The shared fixtures of the test suite."""
