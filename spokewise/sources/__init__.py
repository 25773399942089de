"""Trip data sources: the archive, the folder of JSON Lines files and the live feed."""
