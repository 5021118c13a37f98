"""Loading and coverage checks for the four manually maintained mapping tables."""
