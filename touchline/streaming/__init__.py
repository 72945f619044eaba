"""Incremental versions of the league table and the weekly goal trend."""
