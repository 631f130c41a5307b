"""Cluster geotagged photos by location and time of year."""

__version__ = "0.1.0"
