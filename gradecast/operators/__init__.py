"""Reusable DataFrame operators. Tables, columns and parameters are passed in; nothing is specific to student data."""
