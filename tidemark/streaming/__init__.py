"""Incremental jobs over landed tables read as streams."""
