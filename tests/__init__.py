"""Tests for the macrotide library."""
