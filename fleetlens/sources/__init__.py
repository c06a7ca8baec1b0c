"""Reading inputs and writing or publishing report tables."""
