"""Compositions of the operators into the manufacturing jobs and reports."""
