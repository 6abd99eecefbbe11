"""Raw input readers and output table storage."""
