"""Spark jobs that keep a collection of sports statistics complete and correct."""
