"""Tests for the tillworks library."""
