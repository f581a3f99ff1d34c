"""Writers: the versioned Parquet result table, JDBC upserts and message publishing."""
