"""Continuous intake over request tables read as streams."""
