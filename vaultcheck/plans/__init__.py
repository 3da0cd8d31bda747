"""Reconciliation cases and the audit runs that combine the operators."""
