"""Writers: partitioned Parquet reports, their upkeep, and broker publishing."""
