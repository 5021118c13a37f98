"""Jobs that generate, validate and correct the statutory audit file."""
