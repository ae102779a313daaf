"""Standings, careers, valuations, transfer networks and forecasts."""
