"""Readers for the hotel chain's tables and files, and writers for job output."""
