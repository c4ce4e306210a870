"""Jobs that move data between zones and maintain gold datasets."""
