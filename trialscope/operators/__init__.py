"""Lazy DataFrame operators: cleaning, features, goals, reports, statistics, models."""
