"""Jobs: complete computations over a data folder, from stored tables to a
result DataFrame, plus the publishing and ETL pipelines."""
