"""Tests for the pantrylake library."""
