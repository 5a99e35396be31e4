"""Composite jobs built from the operators: cleaning, reporting, auditing."""
