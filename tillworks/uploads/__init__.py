"""Parsing and pre-load validation of uploaded CSV files, stored one file per row."""
