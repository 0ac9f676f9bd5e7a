"""Writers: safe replacement of Parquet folders and warehouse table loads."""
