"""Writers that publish only complete outputs and preserve previous versions."""
