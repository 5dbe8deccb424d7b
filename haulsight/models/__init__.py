"""Machine learning models trained on service records and the document library."""
