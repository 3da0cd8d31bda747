"""Checks kept up to date while a satellite's rows stream in."""
