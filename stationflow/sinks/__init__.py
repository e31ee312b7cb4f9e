"""Writers: landed JSON documents at exact paths, and versioned Parquet tables."""
