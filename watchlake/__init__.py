"""Snapshot analytics for watchlists of video channels, built on Spark DataFrames."""

__version__ = "0.1.0"
