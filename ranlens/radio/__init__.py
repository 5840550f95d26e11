"""Transformations of radio measurements, the map grid and the site inventory."""
