"""Tests for the training-data operators. All test text is synthetic."""
