"""Compositions of the operators into published tables and reports."""
