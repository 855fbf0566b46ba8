"""Reporting tables: rankings, profiles and scorecards."""
