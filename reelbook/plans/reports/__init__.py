"""Listing and report jobs, with their coverage and error reporting."""
