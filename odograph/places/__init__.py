"""Spatial analyses of travel: grids, zones, stops, popular places and regions."""
