"""Whole plans over the raw tables: the season scoring stages, reports and jobs."""
