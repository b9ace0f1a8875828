"""Jobs that compose operators into runs over a folder of input tables."""
