"""Tests for the corpus operators. All documents, pages and credentials in them are synthetic."""
