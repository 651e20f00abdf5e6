"""Structured Streaming jobs over the ad-click log, the action log and text feeds."""
